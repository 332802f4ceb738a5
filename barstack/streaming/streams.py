"""Structured Streaming jobs over landed raw rows.

* :func:`stream_clean_append` types and validates every new raw row once and
  appends it to a Parquet sink (exactly once through the sink's log and the
  checkpoint).
* :func:`stream_upsert` merges each micro-batch of correction rows into the
  staged bars.  Every batch writes the buckets of symbols that it touches into
  its own folder, which readers see once it is complete; a replayed batch is
  skipped, and a restart resumes from the checkpoint.
* :func:`stream_refresh` does the same and also rebuilds the fact rows of those
  buckets and appends that batch's quality checks.

No watermark is set: a correction of any age is applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barstack.operators.fact import market_fact
from barstack.operators.quality import raw_quality_checks
from barstack.operators.staging import BAR_COLUMNS
from barstack.sources.tables import RAW_PRICE_SCHEMA
from barstack.streaming.merge import merge_bars, valid_changes

def raw_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landed table ``name`` under ``folder``, one file or a folder of files, as a stream of new files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return raw_files_stream(spark, f"{folder}/{name}.parquet", max_files)
    reader = spark.readStream.schema(RAW_PRICE_SCHEMA).option("pathGlobFilter", f"{name}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def raw_files_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw price rows arriving as Parquet files in the folder ``path``."""
    reader = spark.readStream.schema(RAW_PRICE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _trigger(writer, interval: str | None):
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def stream_clean_append(source: DataFrame, target: str, checkpoint: str, interval: str | None = None):
    """Append every new raw row that passes typing and validation, without de-duplication.

    ``interval`` (for example ``"60 minutes"``) runs continuously; without it
    the query processes what is available and stops.
    """
    clean = valid_changes(source).select(*BAR_COLUMNS)
    writer = clean.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return _trigger(writer.outputMode("append"), interval).start()


class BucketedTable:
    """Rows dealt by a hash of their symbol into buckets, of which a batch rewrites only those it touches.

    Version ``n`` is the folder ``version=n``, plain Parquet partitioned by ``bucket``. The mark that Spark leaves
    in a folder once its write is complete makes the version visible as a whole, and the newest visible one
    of each bucket is current.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root, buckets
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @property
    def bucket(self) -> Column:
        """The bucket of a row's symbol."""
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int")

    def bucket_of(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", self.bucket)

    def has(self, version: int) -> bool:
        return self._fs.exists(self._path(f"{self.root}/version={version}/_SUCCESS"))

    def _folders(self, path: str, name: str) -> list[int]:
        """Numbers behind ``name=`` in the names of the folders in ``path``."""
        at = self._path(path)
        names = [f.getPath().getName() for f in self._fs.listStatus(at)] if self._fs.exists(at) else []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{name}="))

    def current(self) -> dict[int, int]:
        """The newest visible version of each bucket."""
        versions = [v for v in self._folders(self.root, "version") if self.has(v)]
        return {b: v for v in versions for b in self._folders(f"{self.root}/version={v}", "bucket")}

    def versions_of(self, buckets: list[int]) -> list[str]:
        """The folders of all visible versions of some buckets."""
        versions = [v for v in self._folders(self.root, "version") if self.has(v)]
        return [f"{self.root}/version={v}/bucket={b}" for v in versions for b in self._folders(f"{self.root}/version={v}", "bucket") if b in buckets]

    def load(self, folders: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or some."""
        folders = [f"{self.root}/version={v}/bucket={b}" for b, v in self.current().items() if buckets is None or b in buckets]
        if not folders:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(*folders)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows``, all rows of every bucket among them, as ``version``.

        Rows that have their ``bucket`` already lie together by it and are not shuffled again.
        """
        if "bucket" not in rows.columns:
            rows = self.bucket_of(rows).repartition("bucket")
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(f"{self.root}/version={version}")


def bucketed_fact(bars: BucketedTable, buckets: list[int] | None = None) -> DataFrame:
    """The fact rows of all buckets of ``bars`` or some, each bucket in one partition."""
    rows = bars.bucket_of(bars.read(buckets)).repartition("bucket")
    return market_fact(rows, partition=["bucket", "symbol"])


def _merge(bars: BucketedTable, batch: DataFrame, batch_id: int) -> list[int]:
    """Merge a batch of corrections into the buckets of ``bars`` that it touches; returns these.

    The valid corrections of every batch are kept beside the bars. A touched bucket is its first version
    merged with all of its corrections so far, so the result doesn't depend on the order and grouping in which
    loads arrive.
    """
    corrections = BucketedTable(bars.spark, f"{bars.root}-corrections", bars.buckets)
    if not corrections.has(batch_id):
        corrections.write(valid_changes(batch).select(*BAR_COLUMNS), batch_id)
    touched = corrections._folders(f"{corrections.root}/version={batch_id}", "bucket")
    if touched and not bars.has(batch_id + 1):
        first = bars._folders(f"{bars.root}/version=0", "bucket")
        schema = valid_changes(batch).select(*BAR_COLUMNS).schema
        target = bars.load([f"{bars.root}/version=0/bucket={b}" for b in touched if b in first], schema)
        changes = bars.load(corrections.versions_of(touched), schema)
        bars.write(merge_bars(target, changes, insert_from="earliest", bucket=bars.bucket), batch_id + 1)
    return touched


def stream_upsert(source: DataFrame, table: BucketedTable, checkpoint: str, interval: str | None = None):
    """Merge each micro-batch of correction rows into the staged bars held in ``table``.

    ``table`` must hold the initial staged bars as version 0.  Batch ``n`` produces version ``n + 1`` of the
    buckets it touches; a batch whose version is complete (a replay after a failure) is skipped.
    """
    writer = source.writeStream.foreachBatch(lambda batch, batch_id: _merge(table, batch, batch_id) and None)
    return _trigger(writer.option("checkpointLocation", checkpoint), interval).start()


def stream_refresh(source: DataFrame, bars: BucketedTable, fact: BucketedTable, quality_log: str,
                   checkpoint: str, interval: str | None = None):
    """Per batch: merge into staged bars, rebuild the touched buckets' fact rows, append quality checks.

    Empty batches do nothing.  Fact rows of a touched bucket are recomputed in full, since one corrected
    close changes every later moving average; all others stay as they are.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if fact.has(batch_id + 1) or batch.isEmpty():
            return
        touched = _merge(bars, batch, batch_id)
        # One folder per batch, replaced on a replay: the log gains each batch's checks once.
        run_ts = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
        raw_quality_checks(batch, run_ts).write.mode("overwrite").parquet(f"{quality_log}/batch_id={batch_id}")
        if touched:
            fact.write(bucketed_fact(bars, touched), batch_id + 1)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()
