"""Hypothesis tests from distributed aggregates.

A test is one aggregate: counts, means and variances (Welch) or regression
moments (slope) per key, followed by closed-form statistics on the
aggregated rows.  The six-test study suite runs as a single aggregate over
a long frame with one row per (observation, test), so the signals are read
once whatever the number of tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barstack.functions.numeric import rounded
from barstack.functions.stats import corr, t_two_sided_p_udf, two_sided_p, verdict
from barstack.operators.fact import FACT_CTE

TEST_COLUMNS = ["n_a", "n_b", "effect", "test_statistic", "p_value", "verdict_95"]


def welch_aggregates(y: Column, in_a: Column, in_b: Column) -> list[Column]:
    """Aggregates behind a Welch test of ``y`` between the rows of group a and b."""
    ya, yb = F.when(in_a, y), F.when(in_b, y)
    return [
        F.count(ya).alias("_na"), F.count(yb).alias("_nb"),
        F.avg(ya).alias("_ma"), F.avg(yb).alias("_mb"),
        F.var_samp(ya).alias("_va"), F.var_samp(yb).alias("_vb"),
    ]


def welch_statistics(dist: str = "normal") -> dict[str, Column]:
    """Effect, t, two-sided p and verdict from :func:`welch_aggregates` columns.

    ``dist="normal"`` takes p from the standard normal; ``dist="t"`` from
    Student's t with Welch-Satterthwaite degrees of freedom (an Arrow UDF on
    the aggregated rows).
    """
    effect = F.col("_ma") - F.col("_mb")
    qa, qb = F.col("_va") / F.col("_na"), F.col("_vb") / F.col("_nb")
    se = F.sqrt(qa + qb)
    t = F.when((F.col("_na") >= 2) & (F.col("_nb") >= 2), F.try_divide(effect, F.nullif(se, F.lit(0.0))))
    if dist == "t":
        dof = F.try_divide((qa + qb) * (qa + qb), qa * qa / (F.col("_na") - 1) + qb * qb / (F.col("_nb") - 1))
        p = t_two_sided_p_udf(t, dof)
    else:
        p = two_sided_p(t)
    return {
        "n_a": F.col("_na"), "n_b": F.col("_nb"),
        "effect": rounded(effect, 4), "test_statistic": rounded(t, 4), "p_value": rounded(p, 4),
        "verdict_95": verdict(p),
    }


def welch_test(df: DataFrame, keys: list[str], y: Column, in_a: Column, in_b: Column, dist: str = "normal") -> DataFrame:
    """Two-sample Welch test of ``y`` between two row groups, per key."""
    stats = welch_statistics(dist)
    return df.groupBy(*keys).agg(*welch_aggregates(y, in_a, in_b)).select(
        *keys, *[stats[c].alias(c) for c in TEST_COLUMNS]
    )


def slope_aggregates(y: Column, x: Column) -> list[Column]:
    """Aggregates behind a least-squares slope test of ``y`` on ``x``."""
    both = y.isNotNull() & x.isNotNull()
    py, px = F.when(both, y), F.when(both, x)
    return [F.count(py).alias("_n"), F.regr_slope(py, px).alias("_slope"), corr(px, py).alias("_r")]


def slope_statistics(dist: str = "normal") -> dict[str, Column]:
    """Slope, correlation-based t, two-sided p and verdict from :func:`slope_aggregates`.

    ``dist="t"`` takes p from Student's t with ``n - 2`` degrees of freedom.
    """
    r, n = F.col("_r"), F.col("_n")
    # A perfect fit computes to |r| a few ulps below 1; treat that as exactly 1.
    ok = (n >= 3) & r.isNotNull() & (F.abs(r) < 1 - 1e-12)
    t = F.when(ok, r * F.sqrt((n - 2) / (1 - r * r)))
    p = t_two_sided_p_udf(t, (n - 2).cast("double")) if dist == "t" else two_sided_p(t)
    return {
        "n": n,
        "slope": rounded(F.when(ok, F.col("_slope")), 4),
        "test_statistic": rounded(t, 4), "p_value": rounded(p, 4),
        "verdict_95": verdict(p),
    }


def slope_test(df: DataFrame, keys: list[str], y: Column, x: Column, dist: str = "normal") -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` per key, with a correlation t test."""
    stats = slope_statistics(dist)
    cols = ["n", "slope", "test_statistic", "p_value", "verdict_95"]
    return df.groupBy(*keys).agg(*slope_aggregates(y, x)).select(*keys, *[stats[c].alias(c) for c in cols])


def seasonal_half_test(fact: DataFrame) -> DataFrame:
    """Welch test per symbol: weekday intraday returns in January-June against July-December."""
    wk = F.coalesce(F.col("is_weekday"), F.lit(False))
    first_half = wk & F.col("month").between(1, 6)
    second_half = wk & F.col("month").between(7, 12)
    return welch_test(fact, ["symbol"], F.col("pct_change"), first_half, second_half)


def return_persistence_test(fact: DataFrame) -> DataFrame:
    """Slope test per symbol of the intraday return on the previous row's return."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    rows = fact.select("symbol", "pct_change", F.lag("pct_change").over(w).alias("_prev"))
    return slope_test(rows, ["symbol"], F.col("pct_change"), F.col("_prev"))


# The study's six hypotheses: id, kind, group_a label, group_b label, grain.
SUITE = [
    ("H1", "welch", "dollar_weakened", "dollar_strengthened", "monthly"),
    ("H2", "welch", "high_inflation", "low_inflation", "monthly"),
    ("H3", "welch", "prod_cut", "prod_increase", "annual"),
    ("H4", "welch", "vix_stressed", "vix_calm", "monthly"),
    ("H5", "slope", "a_return ~ vix_change", None, "monthly"),
    ("H6", "slope", "a_return ~ usd_change", None, "monthly"),
]


def _entry(hid: str, y: Column, side: Column | None = None, x: Column | None = None) -> Column:
    return F.struct(
        F.lit(hid).alias("hypothesis_id"),
        y.cast("double").alias("y"),
        (side if side is not None else F.lit(None).cast("string")).alias("side"),
        (x if x is not None else F.lit(None).cast("double")).cast("double").alias("x"),
    )


def hypothesis_suite(signals: DataFrame, annual: DataFrame) -> DataFrame:
    """Run the six study tests and score each result's power.

    ``signals`` are the monthly market signals, ``annual`` the annual
    supply-versus-price rows.  Every observation contributes one row per test
    it takes part in; one aggregate then computes all six tests.
    """
    y = F.col("a_return_pct")
    infl = F.col("inflation_yoy_pct")
    infl_mean = signals.filter(y.isNotNull() & infl.isNotNull()).select(F.avg(infl)).scalar()
    usd = F.col("usd_change_pct")
    reg = F.col("vix_regime")
    monthly_rows = signals.select(F.array(
        _entry("H1", y, F.when(usd < 0, "a").when(usd >= 0, "b")),
        _entry("H2", y, F.when(infl >= infl_mean, "a").when(infl < infl_mean, "b")),
        _entry("H4", y, F.when(reg == "stressed", "a").when(reg == "calm", "b")),
        _entry("H5", y, x=F.col("vix_change")),
        _entry("H6", y, x=usd),
    ).alias("e"))
    pc = F.col("production_change")
    annual_rows = annual.select(F.array(
        _entry("H3", F.col("return_yoy_pct"), F.when(pc < 0, "a").when(pc > 0, "b")),
    ).alias("e"))
    long = (
        monthly_rows.unionByName(annual_rows)
        .select(F.inline("e"))
        .filter(F.col("y").isNotNull() & (F.col("side").isNotNull() | F.col("x").isNotNull()))
    )
    ids = F.array(*[F.lit(h[0]) for h in SUITE])
    all_ids = signals.sparkSession.range(1).select(F.explode(ids).alias("hypothesis_id"))
    yv, side = F.col("y"), F.col("side")
    agg = long.groupBy("hypothesis_id").agg(
        *welch_aggregates(yv, side == "a", side == "b"), *slope_aggregates(yv, F.col("x"))
    )
    agg = all_ids.join(agg, "hypothesis_id", "left")
    wst = welch_statistics()
    sst = slope_statistics()
    kind = F.lit(None).cast("string")
    ga = F.lit(None).cast("string")
    gb = F.lit(None).cast("string")
    grain = F.lit(None).cast("string")
    for hid, k, a_lab, b_lab, g in SUITE:
        is_h = F.col("hypothesis_id") == hid
        kind = F.when(is_h, F.lit(k)).otherwise(kind)
        ga = F.when(is_h, F.lit(a_lab)).otherwise(ga)
        gb = F.when(is_h, F.lit(b_lab).cast("string")).otherwise(gb)
        grain = F.when(is_h, F.lit(g)).otherwise(grain)
    is_slope = kind == "slope"
    na = F.coalesce(F.when(is_slope, F.col("_n")).otherwise(F.col("_na")), F.lit(0)).cast("bigint")
    nb = F.when(is_slope, F.lit(None)).otherwise(F.coalesce(F.col("_nb"), F.lit(0))).cast("bigint")
    out = agg.select(
        "hypothesis_id",
        ga.alias("group_a"), gb.alias("group_b"),
        na.alias("n_a"), nb.alias("n_b"),
        F.when(is_slope, sst["slope"]).otherwise(wst["effect"]).alias("effect"),
        *[F.when(is_slope, sst[c]).otherwise(wst[c]).alias(c) for c in ("test_statistic", "p_value", "verdict_95")],
        grain.alias("grain"),
    )
    return score_hypotheses(out)


def score_hypotheses(results: DataFrame) -> DataFrame:
    """Smaller non-null group size and a power flag for each test result."""
    min_n = F.least(F.col("n_a"), F.col("n_b"))
    return results.withColumn("min_n", min_n).withColumn(
        "power_flag",
        F.when(F.col("min_n") >= 30, "ADEQUATE").when(F.col("min_n") >= 15, "LOW POWER").otherwise("VERY LOW POWER"),
    )


def _normal_p_sql(t: str) -> str:
    """Two-sided normal p of SQL expression ``t`` with the same polynomial as :func:`normal_cdf`."""
    k = f"(1.0 / (1.0 + 0.2316419 * abs({t})))"
    poly = (f"{k} * (0.319381530 + {k} * (-0.356563782 + {k} * (1.781477937 + {k} * (-1.821255978 + {k} * 1.330274429))))")
    return f"(2.0 * (exp(-abs({t}) * abs({t}) / 2.0) / sqrt(2.0 * pi()) * {poly}))"


# Reference SQL (DuckDB) for the two daily test instances.
WELCH_TEST_SQL = "WITH " + FACT_CTE + """, g AS (
  SELECT symbol,
         count(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 1 AND 6) AS na,
         count(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 7 AND 12) AS nb,
         avg(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 1 AND 6) AS ma,
         avg(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 7 AND 12) AS mb,
         var_samp(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 1 AND 6) AS va,
         var_samp(pct_change) FILTER (WHERE coalesce(is_weekday, false) AND month BETWEEN 7 AND 12) AS vb
  FROM fact WHERE pct_change IS NOT NULL GROUP BY symbol),
t AS (SELECT *, CASE WHEN na >= 2 AND nb >= 2 AND va / na + vb / nb > 0 THEN (ma - mb) / sqrt(va / na + vb / nb) END AS t
      FROM g)
SELECT symbol, na AS n_a, nb AS n_b, round(ma - mb, 4) AS effect, round(t, 4) AS test_statistic,
       round(""" + _normal_p_sql("t") + """, 4) AS p_value,
       CASE WHEN """ + _normal_p_sql("t") + """ < 0.05 THEN 'REJECT H0' ELSE 'fail to reject H0' END AS verdict_95
FROM t"""

SLOPE_TEST_SQL = "WITH " + FACT_CTE + """, p AS (
  SELECT symbol, pct_change AS y, lag(pct_change) OVER (PARTITION BY symbol ORDER BY trade_date) AS x FROM fact),
g AS (SELECT symbol, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n, regr_slope(y, x) AS slope,
             CASE WHEN var_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_samp(y) FILTER (WHERE x IS NOT NULL) > 0
                  THEN corr(y, x) END AS r
      FROM p GROUP BY symbol),
t AS (SELECT *, n >= 3 AND r IS NOT NULL AND abs(r) < 1 - 1e-12 AS ok FROM g),
u AS (SELECT *, CASE WHEN ok THEN r * sqrt((n - 2) / (1 - r * r)) END AS t FROM t)
SELECT symbol, n, round(CASE WHEN ok THEN slope END, 4) AS slope, round(t, 4) AS test_statistic,
       round(""" + _normal_p_sql("t") + """, 4) AS p_value,
       CASE WHEN """ + _normal_p_sql("t") + """ < 0.05 THEN 'REJECT H0' ELSE 'fail to reject H0' END AS verdict_95
FROM u"""
