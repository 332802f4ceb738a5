"""Session construction and the shared scratch area.

Jobs that write intermediate tables (staged layers, stream sinks and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets
a fresh private temporary folder, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SCRATCH_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "barstack") -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset on a
    local session a private temporary folder is created and recorded there.
    A cluster session without the setting is an error: a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(SCRATCH_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {SCRATCH_CONF} to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="barstack-")
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the scratch root for one run."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
