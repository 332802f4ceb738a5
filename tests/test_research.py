"""Repaired closes and what is built on them, restated figures and regional production, worked by hand or naively."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from barstack.operators import production
from barstack.operators.indicators import with_last_observed

DAY = dt.date(2015, 1, 1)
BARS = "symbol string, trade_date date, low double, high double, close double"
RETURNS = "symbol string, trade_date date, ret double"


def walk(n, seed):
    """Made-up returns in percent, some of them equal."""
    pick = random.Random(seed)
    return [round(pick.gauss(0, 1), 1) for _ in range(n)]


def dated(symbol, values):
    return [(symbol, DAY + dt.timedelta(i), v) for i, v in enumerate(values)]


def test_indicators_are_carried_but_never_back(spark):
    day = lambda n: DAY + dt.timedelta(n)
    bars = spark.createDataFrame([("A", day(0)), ("A", day(5)), ("B", day(5)), ("A", day(400))], "symbol string, trade_date date")
    seen = [("x", day(5), 1.0), ("x", day(6), 2.0), ("other", day(0), 9.0)]
    panel = with_last_observed(bars, spark.createDataFrame(seen, "series string, obs_date date, value double"), {"x": "level", "none": "gone"})
    found = {(r.symbol, r.trade_date): tuple(r)[2:] for r in panel.collect()}
    assert found == {("A", day(0)): (None,) * 4, ("A", day(5)): (1.0, 0, None, None), ("B", day(5)): (1.0, 0, None, None), ("A", day(400)): (2.0, 394, None, None)}


def test_every_region_of_every_layout(spark):
    files = {
        production.WIDE_PREFIX + "a.csv": ["Title", ",,2001,2002", "1,World,10,20", '2,"Chad, north",5,--', "3,Note"],
        production.PAIRS_PREFIX + "a.csv": ["x,2001,9"] * 5 + ["Peru,2001,4,2002,x", " World total ,2001,8,2001,16", ",2001,3"],
        production.SERIES_PREFIX + "a.csv": ['Series Name,"Crude output, world",Mali', "Frequency,A,A", "2001,0,7", "2002,4,1"],
    }
    lines = spark.createDataFrame([(f, i + 1, t) for f, text in files.items() for i, t in enumerate(text)], "file_name string, ln long, line string")
    found = {(r.file_name.split("/")[-1][0], r.region, r.year): (r.production, r.is_world, r.share_pct) for r in production.regional_production(lines).collect()}
    assert found == {
        ("w", "World", 2001): (10, True, 100), ("w", "World", 2002): (20, True, 100), ("w", "Chad, north", 2001): (5, False, 50),
        ("p", "Peru", 2001): (4, False, 25), ("p", "World total", 2001): (16, True, 100),
        ("s", "Crude output, world", 2001): (0, True, None), ("s", "Mali", 2001): (7, False, None),
        ("s", "Crude output, world", 2002): (4, True, 100), ("s", "Mali", 2002): (1, False, 25),
    }
