"""Jobs about loads: what each delivered, what became of it, and loading landed files into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barstack.operators import history
from barstack.plans.layers import Layers, RunLog
from barstack.session import fresh_dir
from barstack.sources import files, tables


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the version history of every bar over all price and correction loads."""
    loads = tables.market_raw(spark, folder).unionByName(tables.market_updates(spark, folder))
    return Layers(fresh_dir(spark, "history")).write(history.bar_versions(loads), "bar_versions")


def reconcile(raw: DataFrame, layers: Layers) -> DataFrame:
    """Write the rejected rows to the table ``quarantine`` and return the account of all loads."""
    layers.write(history.rejected_rows(raw), "quarantine")
    return layers.write(history.reconcile_loads(raw), "load_reconciliation")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile(tables.market_raw(spark, folder), Layers(fresh_dir(spark, "loads")))


def load_raw_files(layers: Layers, prices: DataFrame, indicators: DataFrame, lines: DataFrame) -> DataFrame:
    """Append rows read from landed files to the raw tables and log each load under one new run id.

    Returns this run's log entries. A table that gains no rows is logged ``WARN``. If a load fails, that is
    logged as ``FAIL`` and the later ones still run; the error is raised once all have been tried.
    """
    run_log = RunLog(prices.sparkSession, layers)
    failure = None
    for name, rows in {"market_raw": prices, "indicator_raw": indicators, "production_lines": lines}.items():
        try:
            n = layers.append_counted(rows, name)
            run_log.log(1, "RAW", "ingest", name, n, "OK" if n else "WARN")
        except Exception as error:
            run_log.log(1, "RAW", "ingest", name, None, "FAIL", str(error))
            failure = failure or error
    entries = run_log.entries()
    if failure:
        raise failure
    return entries


def study_raw_load(spark: SparkSession, layers: Layers, prices: tuple[str, DataFrame], indicators: tuple[str, DataFrame], exports: str) -> DataFrame:
    """Load the monthly study's landed files into raw tables; returns the run's log entries.

    ``prices`` and ``indicators`` are each a folder and a manifest of its files, ``exports`` is a folder.
    """
    return load_raw_files(
        layers, files.load_price_csv(spark, *prices), files.load_indicator_csv(spark, *indicators), files.line_ingest(spark, exports)
    ).select("run_id", "step_no", "layer", "step_name", "object_name", "rows_out", "status")
