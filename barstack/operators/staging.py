"""Raw price rows to staged daily bars: type, validate, de-duplicate.

The staged table has one bar per ``(symbol, trade_date)``.  Validation runs
before de-duplication, so a bad later correction never displaces a good
bar.  De-duplication is an aggregate (``max`` of a struct whose leading
fields are the ordering keys) rather than a ranking window. Rows are dealt
by key before it: the aggregate sorts what it gets, and few rows are repeats
that a task could drop before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barstack.functions.parsing import parse_trade_date, plain_double, whole_number
from barstack.sources.tables import COMPANION_COLUMNS

PRICE_COLUMNS = ["open", "high", "low", "close"]

BAR_COLUMNS = [
    "symbol", "trade_date", "open", "high", "low", "close", "volume",
    *COMPANION_COLUMNS, "_file_name", "_loaded_at",
]

# Newest load first, then greater close, high, low, open, volume (nulls
# lowest); the remaining columns only make the choice total.
LATEST_FIRST = ["_loaded_at", "close", "high", "low", "open", "volume", *COMPANION_COLUMNS, "_file_name"]


def typed_bars(raw: DataFrame, keep: list[str] = []) -> DataFrame:
    """Cast the text columns of raw price rows; failures become null. Columns to ``keep`` pass unchanged."""
    return raw.select(
        F.col("symbol"),
        parse_trade_date("date").alias("trade_date"),
        *[plain_double(c).alias(c) for c in PRICE_COLUMNS],
        whole_number("volume").alias("volume"),
        *[plain_double(c).alias(c) for c in COMPANION_COLUMNS],
        F.col("_file_name"),
        F.col("_loaded_at"),
        *keep,
    )


def valid_bar() -> Column:
    """Rows with a trade date, a positive close and ``low <= high``; open is not checked."""
    return (
        F.col("trade_date").isNotNull()
        & (F.col("close") > 0)
        & F.col("low").isNotNull()
        & F.col("high").isNotNull()
        & (F.col("low") <= F.col("high"))
    )


def valid_bars(bars: DataFrame) -> DataFrame:
    return bars.filter(valid_bar())


def dealt(rows: DataFrame, keys: list[str], bucket: Column | None) -> tuple[DataFrame, list[str]]:
    """``rows`` shuffled by ``keys``, or by a ``bucket`` that these decide, and the columns to group them by."""
    if bucket is None:
        return rows.repartition(*keys), keys
    return rows.withColumn("bucket", bucket).repartition("bucket"), ["bucket", *keys]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str], bucket: Column | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (nulls lowest).

    Rows are shuffled by key first, so a task sorts one shuffle partition and
    never all that it reads from files. With a ``bucket`` the result has it as
    a column, and each bucket's rows lie in one partition.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    rows, by = dealt(df, keys, bucket)
    return rows.groupBy(*by).agg(packed).select(*by, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(
        *columns, *by[: -len(keys)]
    )


def dedup_latest(bars: DataFrame, columns: list[str] = BAR_COLUMNS, bucket: Column | None = None) -> DataFrame:
    """One bar per symbol and trade date, newest load winning, with ``columns``.

    Later ranks can't change what earlier ones decide, so ranking ends at the last column asked for.
    """
    last = max((LATEST_FIRST.index(c) for c in columns if c in LATEST_FIRST), default=0)
    return latest_per_key(bars, ["symbol", "trade_date"], LATEST_FIRST[: last + 1], columns, bucket)


def staged_bars(raw: DataFrame, columns: list[str] = BAR_COLUMNS, bucket: Column | None = None) -> DataFrame:
    """Typed, validated, de-duplicated daily bars from raw price rows, with ``columns`` only."""
    return dedup_latest(valid_bars(typed_bars(raw)), columns, bucket)


# Reference SQL (DuckDB) for the staged bars, as CTE fragments so that
# queries built on the staged table can reuse them.
TRADE_DATE_SQL = r"""COALESCE(
           CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
           CASE WHEN regexp_matches(trim(date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(date), '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_matches(trim(date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END)"""

TYPED_BARS_CTE = r"""
typed_bars AS (
  SELECT symbol,
         """ + TRADE_DATE_SQL + r""" AS trade_date,
         CASE WHEN regexp_matches(trim(open), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(open) AS DOUBLE) END AS open,
         CASE WHEN regexp_matches(trim(high), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(high) AS DOUBLE) END AS high,
         CASE WHEN regexp_matches(trim(low), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(low) AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(trim(close), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(close) AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(replace(trim(volume), ',', ''), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN CAST(round(CAST(replace(trim(volume), ',', '') AS DECIMAL(38,10)), 0) AS BIGINT) END AS volume,
         CASE WHEN regexp_matches(trim(sp500), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(sp500) AS DOUBLE) END AS sp500,
         CASE WHEN regexp_matches(trim(dow_jones), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(dow_jones) AS DOUBLE) END AS dow_jones,
         CASE WHEN regexp_matches(trim(usd_index), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(usd_index) AS DOUBLE) END AS usd_index,
         CASE WHEN regexp_matches(trim(gold_etf), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(gold_etf) AS DOUBLE) END AS gold_etf,
         CASE WHEN regexp_matches(trim(oil_etf), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(oil_etf) AS DOUBLE) END AS oil_etf,
         _file_name, _loaded_at
  FROM market_raw
)"""

STAGED_BARS_CTE = TYPED_BARS_CTE + r""",
staged AS (
  SELECT symbol, trade_date, open, high, low, close, volume, sp500, dow_jones, usd_index, gold_etf, oil_etf,
         _file_name, _loaded_at
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, trade_date
        ORDER BY _loaded_at DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                 open DESC NULLS LAST, volume DESC NULLS LAST, sp500 DESC NULLS LAST, dow_jones DESC NULLS LAST,
                 usd_index DESC NULLS LAST, gold_etf DESC NULLS LAST, oil_etf DESC NULLS LAST,
                 _file_name DESC NULLS LAST) AS rn
    FROM typed_bars
    WHERE trade_date IS NOT NULL AND close > 0 AND low IS NOT NULL AND high IS NOT NULL AND low <= high
  ) WHERE rn = 1
)"""

STAGED_BARS_SQL = "WITH " + STAGED_BARS_CTE + "\nSELECT * FROM staged"
