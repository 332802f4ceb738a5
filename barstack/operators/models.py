"""Monthly feature matrix, regime clustering, principal components and fit bands.

The feature matrix has one row per month of the study, so the statistics
used to standardise it are one-row aggregates attached as a scalar
subquery.  Clustering and projection use ``pyspark.ml`` estimators, which
train from distributed aggregates; only the fitted centres (3 x 5) and
loadings (5 x 2) reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barstack.functions.numeric import rounded
from barstack.functions.stats import t_quantile
from barstack.operators.monthly import MARKET_SIGNALS_CTE

# Feature name, source column, standardised column name.
FEATURES = [
    ("a_return", "a_return_pct", "z_a_return"),
    ("b_return", "b_return_pct", "z_b_return"),
    ("a_vol", "a_volatility", "z_a_vol"),
    ("b_vol", "b_volatility", "z_b_vol"),
    ("inflation", "inflation_yoy_pct", "z_inflation"),
]
Z_COLUMNS = [z for _, _, z in FEATURES]


def feature_rows(signals: DataFrame, monthly: DataFrame) -> DataFrame:
    """Months with both returns present, with the five raw features and medians imputed."""
    rows = signals.select("month_start", "a_return_pct", "b_return_pct", "inflation_yoy_pct").join(
        monthly.select("month_start", "a_volatility", "b_volatility"), "month_start", "left"
    ).filter(F.col("a_return_pct").isNotNull() & F.col("b_return_pct").isNotNull())
    medians = rows.select(F.struct(*[F.median(src).alias(name) for name, src, _ in FEATURES]).alias("m")).scalar()
    return rows.select(
        "month_start", *[F.coalesce(F.col(src), medians[name]).alias(name) for name, src, _ in FEATURES]
    )


def standardize_features(signals: DataFrame, monthly: DataFrame) -> DataFrame:
    """The imputed features scaled by mean and population deviation; constants become 0."""
    rows = feature_rows(signals, monthly)
    moments = rows.select(
        F.struct(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("sd")).alias(n) for n, _, _ in FEATURES]).alias("s")
    ).scalar()
    return rows.select(
        "month_start",
        *[
            F.when(moments[n]["sd"] > 0, (F.col(n) - moments[n]["mean"]) / moments[n]["sd"]).otherwise(F.lit(0.0)).alias(z)
            for n, _, z in FEATURES
        ],
        *[F.col(n) for n, _, _ in FEATURES],
    )


def cluster_regimes(standardized: DataFrame, k: int = 3, starts: int = 10, seed: int = 42) -> DataFrame:
    """K-means regimes on the standardised features, best of ``starts`` seeded runs.

    Clusters are renumbered by ascending centroid of the first feature; each
    row carries its cluster's size and feature means in original units.
    With fewer different months than clusters, each different month is a cluster.
    """
    k = standardized.select(*Z_COLUMNS).distinct().limit(k).count()
    if k < 2:
        return _regime_means(standardized.select("month_start", F.lit(0).alias("cluster"), *[n for n, _, _ in FEATURES]))
    assembler = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features")
    data = assembler.transform(standardized).cache()
    best = None
    for i in range(starts):
        km = KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-10, initMode="k-means||", featuresCol="features")
        model = km.fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    k = len(model.clusterCenters())
    order = sorted(range(k), key=lambda c: (float(model.clusterCenters()[c][0]), c))
    relabel = F.element_at(F.array(*[F.lit(order.index(c)) for c in range(k)]), F.col("prediction") + 1)
    assigned = model.transform(data).select("month_start", relabel.alias("cluster"), *[n for n, _, _ in FEATURES])
    data.unpersist()
    return _regime_means(assigned)


def _regime_means(assigned: DataFrame) -> DataFrame:
    """Each month's cluster with that cluster's size and feature means."""
    means = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_months"),
        *[rounded(F.avg(n), 2).alias(f"mean_{n}") for n, _, _ in FEATURES],
    )
    return assigned.select("month_start", "cluster").join(means, "cluster").select(
        "month_start", F.col("cluster").cast("int").alias("cluster"), "n_months",
        *[f"mean_{n}" for n, _, _ in FEATURES],
    )


def pca_projection(standardized: DataFrame, k: int = 2) -> DataFrame:
    """Scores on the first ``k`` principal components and their explained variance ratios.

    Each component is signed so that its largest-magnitude loading is positive.
    """
    if standardized.limit(2).count() < 2:
        scores, ratios = [F.lit(0.0).alias(f"pc{j + 1}") for j in range(k)], [F.lit(None).cast("double").alias(f"ratio{j + 1}") for j in range(k)]
        return standardized.select("month_start", *scores, *ratios)
    data = VectorAssembler(inputCols=Z_COLUMNS, outputCol="features").transform(standardized)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(data)
    loadings = model.pc.toArray()
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    scores = []
    for j in range(k):
        col = loadings[:, j]
        sign = 1.0 if col[abs(col).argmax()] >= 0 else -1.0
        expr = sum((F.col(z) * float(sign * col[i]) for i, z in enumerate(Z_COLUMNS)), F.lit(0.0))
        scores.append(expr.alias(f"pc{j + 1}"))
    return standardized.select(
        "month_start", *scores, *[F.lit(ratios[j]).alias(f"ratio{j + 1}") for j in range(k)]
    )


def linear_fit_band(rows: DataFrame, y: str, x: str, key: str = "month_start", level: float = 0.975) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` with a confidence band at each point."""
    pts = rows.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).select(key, F.col(x).alias("x"), F.col(y).alias("y"))
    fit = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.avg("x").alias("mx"),
    )
    s = fit.select(F.struct("*").alias("f")).scalar()
    # The quantile depends only on the aggregated point count.
    n_points = fit.select("n").first()[0]
    tq = F.lit(t_quantile(level, n_points - 2.0) if n_points >= 3 else None).cast("double")
    fitted = s["intercept"] + s["slope"] * F.col("x")
    ssr = s["syy"] - F.try_divide(s["sxy"] * s["sxy"], s["sxx"])
    se = F.sqrt(F.greatest(ssr, F.lit(0.0)) / (s["n"] - 2))
    half = tq * se * F.sqrt(1.0 / s["n"] + (F.col("x") - s["mx"]) * (F.col("x") - s["mx"]) / s["sxx"])
    ok = (s["n"] >= 3) & (s["sxx"] > 0)
    return pts.select(
        key, "x", "y", fitted.alias("fitted"),
        F.when(ok, fitted - half).alias("lower"), F.when(ok, fitted + half).alias("upper"),
    )


def _standardized_sql(signals_cte: str) -> str:
    imputed = ", ".join(f"coalesce({src}, (SELECT median({src}) FROM kept)) AS {n}" for n, src, _ in FEATURES)
    z = ", ".join(
        f"CASE WHEN stddev_pop({n}) OVER () > 0 THEN ({n} - avg({n}) OVER ()) / stddev_pop({n}) OVER () ELSE 0.0 END AS {zc}"
        for n, _, zc in FEATURES
    )
    return ("WITH " + signals_cte + """,
kept AS (SELECT s.month_start, s.a_return_pct, s.b_return_pct, s.inflation_yoy_pct, m.a_volatility, m.b_volatility
         FROM signals s LEFT JOIN monthly m USING (month_start)
         WHERE s.a_return_pct IS NOT NULL AND s.b_return_pct IS NOT NULL),
imp AS (SELECT month_start, """ + imputed + """ FROM kept)
SELECT month_start, """ + z + " FROM imp")


# Reference SQL (DuckDB) for the standardized monthly feature matrix.
STANDARDIZE_FEATURES_SQL = _standardized_sql(MARKET_SIGNALS_CTE)
