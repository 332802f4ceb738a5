"""Writing layer tables and run-log entries.

Layers are Parquet folders under one root.  A table write replaces the
folder (``overwrite``); logs are appended.  Re-running a job after a stop
therefore rebuilds the tables and adds one further set of log rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("run_started", T.TimestampNTZType()),
    T.StructField("step_no", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("rows_dropped", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


def publish(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


class Layers:
    """Table locations of one deployment, all under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return publish(df, self.path(name), "overwrite")

    def write_counted(self, df: DataFrame, name: str) -> tuple[DataFrame, int]:
        """Write ``df`` and return the table read back with its row count.

        The count is observed while the rows are written, so it costs no
        second pass over the data.
        """
        seen = Observation(f"rows_{name}")
        table = publish(df.observe(seen, F.count(F.lit(1)).alias("n")), self.path(name), "overwrite")
        return table, int(seen.get["n"])

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def append_counted(self, df: DataFrame, name: str) -> int:
        """Append ``df`` and return how many rows that were, observed while they are written."""
        seen = Observation(f"appended_{name}")
        self.append(df.observe(seen, F.count(F.lit(1)).alias("n")), name)
        return int(seen.get["n"])

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


class RunLog:
    """Step entries of one run, appended to the run-log table under one run id.

    Entries are held until :meth:`flush`, which appends them in one write;
    callers flush when a job finishes or fails.
    """

    def __init__(self, spark: SparkSession, layers: Layers, table: str = "run_log", run_id: str | None = None):
        self.spark = spark
        self.layers = layers
        self.table = table
        self.run_id = run_id or str(uuid.uuid4())
        self.started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._pending: list[tuple] = []

    def log(self, step_no: int, layer: str, step_name: str, object_name: str, rows_out: int | None,
            status: str, message: str | None = None, rows_in: int | None = None, rows_dropped: int | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self._pending.append((self.run_id, self.started, step_no, layer, step_name, object_name, rows_in, rows_out,
                              rows_dropped, status, message, now))

    def flush(self) -> None:
        """Append the held entries to the run-log table."""
        if self._pending:
            rows, self._pending = self._pending, []
            self.layers.append(self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1), self.table)

    def step(self, step_no: int, layer: str, step_name: str, object_name: str, df: DataFrame,
             ok=lambda n: n > 0, message: str | None = None, rows: int | None = None) -> int:
        """Log a stage's row count (counted unless given) as ``OK`` or ``WARN`` by ``ok``."""
        n = df.count() if rows is None else rows
        self.log(step_no, layer, step_name, object_name, n, "OK" if ok(n) else "WARN", message)
        return n

    def entries(self) -> DataFrame:
        self.flush()
        return self.layers.read(self.spark, self.table).filter(F.col("run_id") == self.run_id)
