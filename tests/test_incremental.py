"""Merge semantics, streaming against batch, replays and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barstack.operators.fact import market_fact
from barstack.operators.staging import staged_bars
from barstack.sources.tables import RAW_PRICE_SCHEMA
from barstack.streaming import merge, streams

T0, T1, T2 = dt.datetime(2015, 6, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)


def _raw(spark, rows):
    out = []
    for r in rows:
        base = dict(symbol="GOLD", date="2015-05-04", open="10", high="11", low="9", close="10", volume="100",
                    sp500="2000", dow_jones=None, usd_index=None, gold_etf="12", oil_etf=None,
                    _file_name="base.csv", _loaded_at=T0, _run_id="r0")
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_PRICE_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_PRICE_SCHEMA)


def test_match_updates_prices_and_keeps_companions(spark):
    target = staged_bars(_raw(spark, [{}]))
    changes = _raw(spark, [{"close": "10.5", "volume": None, "sp500": "9999", "_file_name": "fix.csv", "_loaded_at": T1}])
    row = merge.upsert_bars(target, changes).collect()[0]
    assert (row.close, row.volume, row.sp500, row._file_name, row._loaded_at) == (10.5, None, 2000.0, "base.csv", T1)


def test_new_key_inserted_and_bad_correction_ignored(spark):
    target = staged_bars(_raw(spark, [{}]))
    changes = _raw(spark, [
        {"date": "2015-05-05", "close": "10.2", "_file_name": "late.csv", "_loaded_at": T1},
        {"close": "0", "_loaded_at": T2},
    ])
    out = {r.trade_date: r for r in merge.upsert_bars(target, changes).collect()}
    assert out[dt.date(2015, 5, 5)]._file_name == "late.csv" and out[dt.date(2015, 5, 4)].close == 10.0


def test_applying_changes_twice_changes_nothing(spark, small):
    from barstack.plans import incremental

    from barstack.sources import tables

    once = incremental.upsert_bars(spark, small)
    twice = merge.upsert_bars(once, tables.market_updates(spark, small))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def _write_loads(spark, raw, root):
    """One Parquet file per load, written oldest first so the stream sees them in load order."""
    loads = sorted(r["_loaded_at"] for r in raw.select("_loaded_at").distinct().collect())
    for i, ts in enumerate(loads):
        path = os.path.join(root, f"load={i:05d}")
        raw.filter(F.col("_loaded_at") == F.lit(ts)).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(root, f"part-{i:05d}.parquet"))
        os.utime(os.path.join(root, f"part-{i:05d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))
    return loads


def test_stream_upsert_equals_loads_applied_one_by_one(spark, small):
    from barstack.sources import tables

    updates = tables.market_updates(spark, small)
    base = staged_bars(tables.market_raw(spark, small))
    work = tempfile.mkdtemp(prefix="upsert-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    loads = _write_loads(spark, updates, src)
    # Brute force: apply each load on its own, in load order.
    expected = base
    for ts in loads:
        expected = merge.merge_bars(
            expected, staged_bars(updates.filter(F.col("_loaded_at") == F.lit(ts))), insert_from="latest"
        ).checkpoint()
    expected = expected.cache()
    table = streams.BucketedTable(spark, os.path.join(work, "bars"))
    table.write(base, 0)
    q = streams.stream_upsert(streams.raw_files_stream(spark, src, max_files=2), table, os.path.join(work, "ck"))
    q.awaitTermination()
    got = table.read()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # A restart with nothing new changes nothing.
    current = table.current()
    q = streams.stream_upsert(streams.raw_files_stream(spark, src), table, os.path.join(work, "ck"))
    q.awaitTermination()
    assert table.current() == current


def test_stream_refresh_leaves_untouched_buckets_as_they_are(spark):
    work = tempfile.mkdtemp(prefix="refresh-")
    rows = [{"symbol": s, "date": f"2015-05-0{d}", "close": f"{9 + d / 10}"} for s in ("GOLD", "AAA", "BBB") for d in (4, 5, 6)]
    bars, fact = (streams.BucketedTable(spark, os.path.join(work, name), buckets=8) for name in ("bars", "fact"))
    bars.write(staged_bars(_raw(spark, rows)), 0)
    fact.write(market_fact(bars.read()), 0)
    # The second correction is older than the first and arrives later; the third brings a new symbol.
    loads = [[{"symbol": "AAA", "close": "10.5", "_loaded_at": T2}], [{"symbol": "AAA", "close": "9.9", "_loaded_at": T1}], [{"symbol": "CCC", "_loaded_at": T1}]]
    src = os.path.join(work, "src")
    for load in loads:
        _raw(spark, load).coalesce(1).write.mode("append").parquet(src)
        streams.stream_refresh(streams.raw_files_stream(spark, src), bars, fact, os.path.join(work, "log"), os.path.join(work, "ck")).awaitTermination()
    bucket = {r.symbol: r.bucket for r in bars.bucket_of(bars.read()).select("symbol", "bucket").distinct().collect()}
    touched = {bucket["AAA"], bucket["CCC"]}
    assert {b for b, v in fact.current().items() if v} == touched and bucket["GOLD"] not in touched
    assert {r.symbol: r.close for r in bars.read().where("trade_date = '2015-05-04'").collect()} == {"GOLD": 9.4, "AAA": 10.5, "BBB": 9.4, "CCC": 10.0}
    expected = market_fact(bars.read())
    assert fact.read().exceptAll(expected).count() == 0 and fact.read().count() == expected.count() == 10
    assert spark.read.parquet(os.path.join(work, "log")).select("batch_id").distinct().count() == 3


def test_stream_append_equals_filtered_typed_rows(spark, small):
    from barstack.sources import tables

    raw = tables.market_raw(spark, small)
    work = tempfile.mkdtemp(prefix="append-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _write_loads(spark, raw.limit(2000), src)
    q = streams.stream_clean_append(streams.raw_files_stream(spark, src, max_files=3), os.path.join(work, "out"),
                                    os.path.join(work, "ck"))
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(work, "out"))
    expected = merge.valid_changes(spark.read.parquet(src))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_snapshot_after_every_load_equals_staging_of_both_tables(spark, small):
    from barstack.sources import tables

    raw, upd = tables.market_raw(spark, small), tables.market_updates(spark, small)
    snap = merge.snapshot_as_of([raw, upd], "2099-01-01 00:00:00")
    full = staged_bars(raw.unionByName(upd))
    assert snap.exceptAll(full).count() == 0 and full.exceptAll(snap).count() == 0


def test_stream_append_restart_adds_no_repeats(spark, small):
    from barstack.sources import tables

    work = tempfile.mkdtemp(prefix="append-restart-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    _write_loads(spark, tables.market_raw(spark, small).limit(500), src)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    streams.stream_clean_append(streams.raw_files_stream(spark, src, max_files=2), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    streams.stream_clean_append(streams.raw_files_stream(spark, src), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == first


def test_fact_rows_of_a_bucketed_table_are_shuffled_once(spark):
    bars = streams.BucketedTable(spark, os.path.join(tempfile.mkdtemp(), "bars"), buckets=4)
    staged = staged_bars(_raw(spark, [{"symbol": s, "date": f"2015-05-0{d}"} for s in "ABC" for d in range(1, 8)]), bucket=bars.bucket)
    bars.write(staged, 0)
    fact = streams.bucketed_fact(bars)
    for rows in (staged, fact):
        assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert fact.drop("bucket").exceptAll(market_fact(bars.read())).isEmpty() and fact.count() == 21
