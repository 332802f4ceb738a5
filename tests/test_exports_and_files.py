"""Production export layouts and the landed-file readers, on small files written by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from barstack.operators import production as prod
from barstack.sources import files


def _lines(spark, files_lines):
    rows = [(name, i + 1, line) for name, lines in files_lines.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, ln long, line string")


def test_wide_layout_reads_world_rows_with_quotes(spark):
    lines = _lines(spark, {"exports/production/wide_1.csv": [
        "Source: made-up export for the test", "", ",2001,2002,2003",
        ',"North, total",1,2,3', ",World production,\"1,100.5\",200,--", ",WORLD total,900,250,NA",
    ]})
    got = {(r.year, r.production) for r in prod.wide_years_to_long(lines).collect()}
    # The cell behind the label belongs to the first year, though it stands under the second.
    assert got == {(2001, 1100.5), (2002, 250.0)}


def test_pairs_layout_uses_last_world_line_from_line_six(spark):
    body = ["t", "t", "t", "t", ""]
    lines = _lines(spark, {
        "exports/production/pairs_1.csv": body + ["Region,2001,5", "World,2001,10,2002,x,2003,30", "World (revised),2001,11,2002,22"],
        "exports/production/pairs_2.csv": ["World,2001,10"] + body,
        "exports/production/pairs_3.csv": body + ["World,2001,10", "Note: World totals differ"],
    })
    got = {(r.file_name[-11:], r.year, r.production) for r in prod.pairs_to_long(lines).collect()}
    assert got == {("pairs_1.csv", 2001, 11.0), ("pairs_1.csv", 2002, 22.0)}


def test_named_series_layout(spark):
    lines = _lines(spark, {
        "exports/production/series_1.csv": [
            'Series Name,"Crude output, north","Crude output, world"', "Frequency,Annual,Annual", "",
            "2001,5,70", "2002,6,NA", "2001,1,75", "Footnote: rounded",
        ],
        "exports/production/series_2.csv": ['Series Name,"Crude output, world"', "2001,80"],
    })
    got = {(r.file_name[-12:], r.year, r.production) for r in prod.named_series_extract(lines).collect()}
    assert got == {("series_1.csv", 2001, 75.0)}


def test_annual_to_monthly_repeats_each_year(spark):
    annual = spark.createDataFrame([(2001, 5.0)], "year int, production double")
    rows = prod.annual_to_monthly(annual).orderBy("month_start").collect()
    assert len(rows) == 12 and rows[0].month_start == dt.date(2001, 1, 1) and rows[-1].granularity == "ANNUAL_FFILL"


def test_position_csv_drops_short_lines_and_ignores_surplus_columns(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "x.csv"), "w") as fh:
        fh.write("date,open,high,low,close,volume,sp500,dow_jones,usd_index,gold_etf,oil_etf,extra\n")
        fh.write('2015-01-02,1,2,0.5, 1.5 ,"1,200",NULL,,N/A,n/a,NaN,zzz\n')
        fh.write("2015-01-03,1,2\n")
    manifest = spark.createDataFrame([("a/x.csv", "landing/x.csv", "GOLD", dt.datetime(2015, 1, 3), "r1")],
                                     "path string, _file_name string, symbol string, _loaded_at timestamp_ntz, _run_id string")
    out = files.load_price_csv(spark, root, manifest).cache()
    rows = out.collect()
    assert files.load_price_csv(spark, root, manifest).select("date").count() == 1
    assert len(rows) == 1 and rows[0].close == "1.5" and rows[0].volume == "1,200" and rows[0].sp500 is None
    assert rows[0].oil_etf is None and rows[0]._file_name == "landing/x.csv"
    assert out.select("date").count() == 1


def test_header_csv_is_order_independent(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(root, "one.csv"), "w") as fh:
        fh.write("Date,Price,Open,High,Low,Vol.,Change %\n2015-01-02,10,9,11,8,1.2K,1%\n")
    with open(os.path.join(root, "two.csv"), "w") as fh:
        fh.write(' vol. ,low,HIGH,open,price,date\n"2,000",8,11,9,10,2015-01-02\n')
    manifest = spark.createDataFrame([("one.csv", "one.csv", "OIL"), ("two.csv", "two.csv", "OIL")],
                                     "path string, _file_name string, symbol string")
    rows = {r._file_name: r for r in files.load_header_csv(spark, root, manifest).collect()}
    assert (rows["one.csv"].close, rows["one.csv"].volume) == ("10", "1.2K")
    assert (rows["two.csv"].close, rows["two.csv"].volume, rows["two.csv"].date) == ("10", "2,000", "2015-01-02")


def test_line_ingest_and_inventory(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    with open(os.path.join(root, "e.csv"), "w") as fh:
        fh.write("a,b\n\n  c  \n")
    open(os.path.join(root, "empty.csv"), "w").close()
    open(os.path.join(root, "_hidden.csv"), "w").close()
    lines = sorted((r.file_name, r.ln, r.line) for r in files.line_ingest(spark, root).collect())
    assert lines == [("e.csv", 1, "a,b"), ("e.csv", 2, ""), ("e.csv", 3, "  c  ")]
    inv = {r.path: r.size_bytes for r in files.landing_inventory(spark, root).collect()}
    assert inv == {"e.csv": 11, "empty.csv": 0}


def test_tasks_list_the_folders_of_a_landing_area(spark, tmp_path):
    for name in ["a/b/x.csv", "a/_tmp/y.csv", "c/.z.csv", "top.csv", "_d/w.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("1" if name == "a/b/x.csv" else "")
    found = files.landing_inventory(spark, str(tmp_path))
    # A file that lands later is seen, since its folder is listed when the rows are asked for.
    (tmp_path / "c/late.csv").write_text("22")
    assert {(r.path, r.size_bytes) for r in found.collect()} == {("a/b/x.csv", 1), ("top.csv", 0), ("c/late.csv", 2)}
