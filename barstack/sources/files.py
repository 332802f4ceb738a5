"""Readers for landed files: price CSVs by position or by header, file listings, text lines.

All readers run on Spark's file sources, so files are listed and split
across tasks; only per-file header positions (one small row per file) are
derived and joined back.  Lineage that is known per file (symbol, load
time, run id) comes from a manifest DataFrame joined on the file name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barstack.functions.parsing import CSV_NULL_TOKENS, INDICATOR_NULL_TOKENS, null_tokens
from barstack.operators.production import split_cells
from barstack.sources.tables import RAW_PRICE_COLUMNS

CSV_COLUMNS = [c for c in RAW_PRICE_COLUMNS if c != "symbol"]
CORRUPT = "_corrupt_record"

# Source header -> bar column, for exports laid out like the oil file.
OIL_HEADER_MAPPING = {"Date": "date", "Open": "open", "High": "high", "Low": "low", "Price": "close", "Vol.": "volume"}


def _root_uri(spark: SparkSession, root: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toString().rstrip("/")


def relative_name(spark: SparkSession, root: str, file_path: Column) -> Column:
    """A file's path relative to the folder ``root``, from its qualified URI."""
    base = _root_uri(spark, root)
    bare = base.split(":", 1)[1].lstrip("/")
    return F.regexp_replace(file_path, r"^[a-z]+:/*" + _escape(bare) + "/", "")


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)


def _positioned_csv(spark: SparkSession, root: str, columns: list[str], tokens: list[str]) -> DataFrame:
    """Well-formed data lines of the CSV files under ``root``: each file's ``path``, then its fields by position.

    Values are trimmed and null tokens nulled, surplus columns are ignored, and lines with too few fields
    are dropped whichever columns are used later: every line is parsed in full.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("columnPruning", False)
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(root)
        .select("*", relative_name(spark, root, F.col("_metadata.file_path")).alias("path"))
    )
    # Malformed lines are either short (dropped) or long (kept: extra fields ignored).
    n_fields = F.size(F.split(F.col(CORRUPT), r',(?=(?:[^"]*"[^"]*")*[^"]*$)'))
    return df.filter(F.col(CORRUPT).isNull() | (n_fields >= len(columns))).select("path", *[null_tokens(c, tokens).alias(c) for c in columns])


def load_price_csv(spark: SparkSession, root: str, manifest: DataFrame, columns: list[str] = CSV_COLUMNS,
                   tokens: list[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Price CSV files under ``root`` by column position, as text, with lineage.

    ``manifest`` has one row per file: ``path`` (relative to ``root``) and
    the lineage to stamp on its rows, ``_file_name`` (the landed name),
    ``symbol``, ``_loaded_at`` and ``_run_id``.
    """
    return _positioned_csv(spark, root, columns, tokens).join(manifest, "path").select(
        "symbol", *columns, "_file_name", "_loaded_at", "_run_id"
    )


def load_indicator_csv(spark: SparkSession, root: str, manifest: DataFrame, tokens: list[str] = INDICATOR_NULL_TOKENS) -> DataFrame:
    """Indicator CSV files under ``root``, with a date and a value per line, as text, with lineage.

    ``manifest`` gives each file's ``path``, ``series``, ``_source_file``, ``_loaded_at`` and ``_run_id``.
    """
    return _positioned_csv(spark, root, ["obs_date", "value"], tokens).join(manifest, "path").select(
        "series", "obs_date", "value", "_source_file", "_loaded_at", "_run_id"
    )


def load_header_csv(spark: SparkSession, root: str, manifest: DataFrame,
                    mapping: dict[str, str] = OIL_HEADER_MAPPING) -> DataFrame:
    """Price CSV files under ``root`` read by header name, whatever each file's column order.

    ``manifest`` maps each file's ``path`` (relative to ``root``) to its
    ``_file_name`` and ``symbol``.

    Lines are read as text and split with a quote-aware pattern where they hold
    quotes; each file's header line (the line naming any mapped header) gives
    that file's column positions.  These meet the manifest first, so the data
    lines are joined once, and as text.  Header names match after trimming,
    case-insensitively; a missing header yields nulls.
    """
    wanted = {k.strip().lower(): v for k, v in mapping.items()}
    lines = spark.read.option("recursiveFileLookup", True).text(root).select(
        relative_name(spark, root, F.col("_metadata.file_path")).alias("path"), "value"
    )
    names = F.transform(split_cells(F.col("value")), lambda c: F.lower(c))
    # A line without letters names no header that has some, so lines of figures needn't be searched.
    searched = F.lit(any(k == k.upper() for k in wanted)) | (F.lower("value") != F.upper("value"))
    is_header = searched & F.arrays_overlap(names, F.array(*[F.lit(k) for k in wanted]))
    positions = lines.filter(is_header).select("path", names.alias("names")).select(
        "path", *[F.array_position("names", F.lit(k)).alias(f"_p_{v}") for k, v in wanted.items()]
    )
    layouts = positions.join(manifest.select("path", "_file_name", "symbol"), "path")
    cells = F.when(F.col("value").contains('"'), split_cells(F.col("value"))).otherwise(F.split("value", ","))
    data = lines.filter(~is_header & F.col("value").contains(",")).join(layouts, "path").withColumn("cells", cells)
    out_cols = []
    for v in dict.fromkeys(mapping.values()):
        cell = F.when(F.col(f"_p_{v}") > 0, F.try_element_at("cells", F.col(f"_p_{v}").cast("int")))
        out_cols.append(F.when(F.trim(cell) != "", F.trim(cell)).alias(v))
    return data.filter(F.size("cells") > 1).select("symbol", "_file_name", *out_cols)


def _mounted_inventory(spark: SparkSession, root: str) -> DataFrame:
    schema = "path string, size_bytes bigint, modified timestamp"

    def listed(folder: str, recursive: bool) -> list[tuple[str, arrow_fs.FileInfo]]:
        found = arrow_fs.LocalFileSystem().get_file_info(arrow_fs.FileSelector(folder, recursive=recursive))
        named = [(f.path[len(root.rstrip("/")) + 1 :], f) for f in found]
        return [(name, f) for name, f in named if not any(part.startswith((".", "_")) for part in name.split("/"))]

    def rows(files: list[tuple[str, arrow_fs.FileInfo]]) -> pa.RecordBatch:
        files = [(name, f) for name, f in files if f.type == arrow_fs.FileType.File]
        modified = pa.array([f.mtime_ns // 1_000_000 * 1000 for _, f in files], pa.int64()).cast(pa.timestamp("us", "UTC"))
        return pa.record_batch({"path": pa.array([n for n, _ in files], pa.string()), "size_bytes": pa.array([f.size for _, f in files], pa.int64()), "modified": modified})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("folder").to_pylist():
                yield rows(listed(f"{root.rstrip('/')}/{name}", True))

    top = listed(root, False)
    folders = [(name,) for name, f in top if f.type == arrow_fs.FileType.Directory]
    spread = spark.createDataFrame(folders, "folder string").repartition(max(1, min(len(folders), 4 * spark.sparkContext.defaultParallelism)))
    return spark.createDataFrame(pa.Table.from_batches([rows(top)])).select("path", "size_bytes", F.col("modified").cast("timestamp")).unionByName(
        spread.mapInArrow(run, schema)
    )


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` (recursively) with size and modification time; contents are not read.

    Zero-byte files are listed too (Spark's file sources skip them).  Hidden
    files and folders, whose names start with a dot or underscore, are left
    out.  In a folder that is mounted everywhere only the top is listed here,
    and tasks list the folders in it; other file systems are listed through
    Hadoop.
    """
    uri = _root_uri(spark, root)
    if uri.startswith("file:"):
        return _mounted_inventory(spark, root.removeprefix("file://") if root.startswith("file://") else root.removeprefix("file:"))
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    rows = []
    listing = fs.listFiles(base, True)
    while listing.hasNext():
        st = listing.next()
        rel = st.getPath().toString()[len(prefix):]
        if any(part.startswith((".", "_")) for part in rel.split("/")):
            continue
        modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)
        rows.append((rel, int(st.getLen()), modified))
    return spark.createDataFrame(rows, "path string, size_bytes bigint, modified timestamp")


def line_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the text files under ``root``, numbered from 1 within its file.

    Each file is read whole by one task, so numbering is exact; empty lines
    are kept and a final line break adds no line.
    """
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True).select(
        relative_name(spark, root, F.col("_metadata.file_path")).alias("file_name"), F.col("value")
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substr(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    pieces = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select("file_name", F.posexplode(pieces).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("ln"), "line"
    )
