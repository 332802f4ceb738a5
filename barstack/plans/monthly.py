"""The monthly study: landed prices, indicators and exports to the executive brief.

:class:`MonthlyStudy` materialises each layer once (clean prices, monthly
indicators, production, monthly fact, signals, test results,
recommendations), logging every step under one run id.  Writing the layers
cuts the lineage between steps, so a lost executor recomputes one step, not
the whole study, and later steps read compact tables instead of re-deriving
them from raw rows.  A failing step is logged ``FAIL`` before the error is
raised.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barstack.operators import exposure as ex
from barstack.operators import hypothesis as hy
from barstack.operators import models as md
from barstack.operators import monthly as mo
from barstack.operators import pairs as pr
from barstack.operators import prices as px
from barstack.operators import production as prod
from barstack.operators import quality as qa
from barstack.operators import reports as rp
from barstack.operators.indicators import clean_indicator, indicator_monthly
from barstack.plans.layers import Layers, RunLog
from barstack.session import fresh_dir
from barstack.sources import tables


def _logged(step_no: int, layer: str, step_name: str, object_name: str, ok=lambda n: n > 0, check=None):
    """Run a layer-building method once and log its row count, and ``FAIL`` on error.

    ``check`` grades the built table itself instead of its row count.
    """

    def wrap(fn):
        @functools.wraps(fn)
        def inner(self):
            if fn.__name__ in self._built:
                return self._built[fn.__name__]
            self._depth += 1
            try:
                df = fn(self)
                self.run_log.step(step_no, layer, step_name, object_name, df, (lambda n: check(df)) if check else ok, rows=self._counts.get(fn.__name__))
            except Exception as exc:
                self.run_log.log(step_no, layer, step_name, object_name, None, "FAIL", str(exc))
                self.run_log.flush()
                raise
            finally:
                self._depth -= 1
            if self._depth == 0:
                self.run_log.flush()
            self._built[fn.__name__] = df
            return df

        return inner

    return wrap


class MonthlyStudy:
    """One run of the monthly study over the landed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, layers: Layers, a: str = "GOLD", b: str = "OIL"):
        self.spark, self.folder, self.layers, self.a, self.b = spark, folder, layers, a, b
        self.run_log = RunLog(spark, layers)
        self._built: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}
        self._depth = 0

    def _write(self, step: str, df: DataFrame, name: str) -> DataFrame:
        """Write a layer, keeping the row count observed during the write for the step's log entry."""
        table, self._counts[step] = self.layers.write_counted(df, name)
        return table

    def raw(self) -> DataFrame:
        return tables.market_raw(self.spark, self.folder)

    @_logged(1, "RAW", "load_raw_files", "RAW.PRICES_RAW")
    def raw_prices(self) -> DataFrame:
        return self.raw()

    @_logged(2, "RAW", "reshape_production", "CLEAN.PRODUCTION_MONTHLY")
    def production_monthly(self) -> DataFrame:
        lines = tables.production_lines(self.spark, self.folder)
        annual = self.layers.write(prod.annual_production(lines), "production_annual")
        return self._write("production_monthly", prod.annual_to_monthly(annual), "production_monthly")

    def production_annual(self) -> DataFrame:
        self.production_monthly()
        return self.layers.read(self.spark, "production_annual")

    @_logged(3, "RAW", "profile_raw", "RAW.PROFILE", ok=lambda n: True)
    def profile(self) -> DataFrame:
        return self._write("profile", qa.raw_profile(self.raw()), "raw_profile")

    @_logged(4, "CLEAN", "clean_prices", "CLEAN.PRICES")
    def clean_prices(self) -> DataFrame:
        return self._write("clean_prices", px.clean_prices(self.raw()), "clean_prices")

    def observations(self) -> DataFrame:
        return clean_indicator(tables.indicator_raw(self.spark, self.folder))

    @_logged(4, "CLEAN", "indicator_monthly", "CLEAN.INDICATORS_MONTHLY")
    def indicators(self) -> DataFrame:
        return self._write("indicators", indicator_monthly(self.observations()), "indicators_monthly")

    @_logged(5, "ANALYTICS", "monthly_market_fact", "ANALYTICS.MONTHLY_FACT",
             check=lambda fact: fact.filter("in_overlap").count() >= 24)
    def monthly_fact(self) -> DataFrame:
        fact = mo.monthly_market_fact(self.clean_prices(), self.indicators(), self.production_monthly(), self.a, self.b)
        return self._write("monthly_fact", fact, "monthly_fact")

    def overlap_months(self) -> int:
        return self.monthly_fact().filter("in_overlap").count()

    @_logged(5, "ANALYTICS", "market_signals", "ANALYTICS.MARKET_SIGNALS")
    def signals(self) -> DataFrame:
        n = self.overlap_months()
        self.run_log.log(5, "ANALYTICS", "overlap_window", "ANALYTICS.MONTHLY_FACT", n, "OK" if n >= 24 else "WARN",
                         f"{n} overlap months")
        return self._write("signals", mo.market_signals(self.monthly_fact()), "market_signals")

    @_logged(6, "ANALYTICS", "volatility_regimes", "ANALYTICS.VOLATILITY_REGIMES")
    def regime_profile(self) -> DataFrame:
        return mo.volatility_regime_profile(self.signals(), self.monthly_fact())

    def annual_supply(self) -> DataFrame:
        return mo.annual_supply_vs_price(self.clean_prices(), self.production_annual(), self.b)

    @_logged(7, "ANALYTICS", "hypothesis_tests", "ANALYTICS.HYPOTHESIS_RESULTS", ok=lambda n: n == 6)
    def hypotheses(self) -> DataFrame:
        suite = hy.hypothesis_suite(self.signals(), self.annual_supply())
        run = suite.withColumn("run_id", F.lit(self.run_log.run_id))
        self.layers.append(run, "hypothesis_results")
        return self.layers.read(self.spark, "hypothesis_results").filter(
            F.col("run_id") == self.run_log.run_id
        ).drop("run_id")

    def hypothesis_report(self) -> DataFrame:
        """Publish the test results with readouts; the log says how many are significant or underpowered."""
        report, n = self.layers.write_counted(rp.hypothesis_report(self.hypotheses()), "hypothesis_report")
        rejected, weak = report.agg(F.count_if(F.col("verdict_95") == "REJECT H0"), F.count_if(F.col("power_flag") != "ADEQUATE")).first()
        message = f"{rejected} of {n} tests reject H0; {weak} are underpowered"
        self.run_log.log(7, "ANALYTICS", "hypothesis_report", "ANALYTICS.HYPOTHESIS_REPORT", n, "OK" if n == 6 else "WARN", message)
        self.run_log.flush()
        return report

    @_logged(3, "CLEAN", "quality_report", "CLEAN.QUALITY_REPORT")
    def quality_report(self) -> DataFrame:
        """Raw against clean rows of every dataset that the study reads."""
        lines, landed = tables.production_lines(self.spark, self.folder), tables.indicator_raw(self.spark, self.folder)
        report = qa.study_quality_report(
            qa.quality_report(self.raw(), px.flag_outliers(self.clean_prices())),
            qa.indicator_quality(landed, self.observations()),
            qa.export_quality(lines, prod.production_by_file(lines)),
        )
        return self._write("quality_report", report, "quality_report")

    @_logged(8, "ANALYTICS", "recommendations", "ANALYTICS.RECOMMENDATIONS")
    def recommendations(self) -> DataFrame:
        return self._write("recommendations", rp.recommendations(self.hypotheses()), "recommendations")

    def brief(self) -> DataFrame:
        return rp.executive_brief(self.signals(), self.recommendations())

    @_logged(9, "ANALYTICS", "executive_dashboard", "ANALYTICS.EXECUTIVE_DASHBOARD")
    def dashboard(self) -> DataFrame:
        events = tables.market_events(self.spark, self.folder)
        return self._write("dashboard", rp.executive_dashboard(self.signals(), self.monthly_fact(), events), "executive_dashboard")

    def run(self) -> DataFrame:
        """Every step in order; returns the executive brief."""
        self.raw_prices()
        self.production_monthly()
        self.profile()
        self.clean_prices()
        self.indicators()
        self.signals()
        self.regime_profile()
        self.hypotheses()
        self.recommendations()
        self.dashboard()
        return self.brief()


def study(spark: SparkSession, folder: str) -> MonthlyStudy:
    return MonthlyStudy(spark, folder, Layers(fresh_dir(spark, "monthly")))


# Jobs of the monthly study ---------------------------------------------------------

def monthly_study_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole study; returns the brief (the run log is under the study's layers)."""
    return study(spark, folder).run()


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).clean_prices()


def flag_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return px.flag_outliers(px.clean_prices(tables.market_raw(spark, folder)))


def monthly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return px.monthly_price_stats(px.clean_prices(tables.market_raw(spark, folder)))


def volatility_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return mo.volatility_distribution(px.clean_prices(tables.market_raw(spark, folder)))


def indicator_monthly_build(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).indicators()


def zero_and_stale_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return qa.zero_and_stale_quotes(clean_indicator(tables.indicator_raw(spark, folder)))


def period_overlap(spark: SparkSession, folder: str) -> DataFrame:
    a = px.clean_prices(tables.market_raw(spark, folder)).filter(F.col("symbol") == "GOLD").select(F.col("trade_date").alias("d"))
    b = clean_indicator(tables.indicator_raw(spark, folder)).filter(F.col("series") == "usd_broad").select(F.col("obs_date").alias("d"))
    return pr.period_overlap(a, b)


def indicator_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly tables are written first, since each is compared with its own month before and with the other."""
    layers = Layers(fresh_dir(spark, "lead-lag"))
    prices = layers.write(px.monthly_price_stats(px.clean_prices(tables.market_raw(spark, folder))), "monthly_prices")
    indicators = layers.write(indicator_monthly(clean_indicator(tables.indicator_raw(spark, folder))), "indicators_monthly")
    return ex.indicator_lead_lag(prices, indicators)


def wide_years_to_long(spark: SparkSession, folder: str) -> DataFrame:
    return prod.wide_years_to_long(tables.production_lines(spark, folder))


def pairs_to_long(spark: SparkSession, folder: str) -> DataFrame:
    return prod.pairs_to_long(tables.production_lines(spark, folder))


def named_series_extract(spark: SparkSession, folder: str) -> DataFrame:
    return prod.named_series_extract(tables.production_lines(spark, folder))


def regional_production_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the yearly production of every region in the landed exports."""
    return Layers(fresh_dir(spark, "regions")).write(prod.regional_production(tables.production_lines(spark, folder)), "production_by_region")


def production_reshape(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).production_monthly()


def monthly_market_fact(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).monthly_fact()


def market_signals(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).signals()


def volatility_regime_profile(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).regime_profile()


def event_impact(spark: SparkSession, folder: str) -> DataFrame:
    return mo.event_impact(tables.market_events(spark, folder), px.clean_prices(tables.market_raw(spark, folder)))


def annual_supply_vs_price(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).annual_supply()


def hypothesis_suite(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).hypotheses()


def hypothesis_report(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).hypothesis_report()


def study_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).quality_report()


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).recommendations().select(
        "rec_id", "evidence", "theme", "confidence", "recommended_action", "power_flag", "p_value"
    )


def executive_brief(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).brief()


def executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return study(spark, folder).dashboard()


def linear_fit_band(spark: SparkSession, folder: str) -> DataFrame:
    return md.linear_fit_band(study(spark, folder).signals(), "a_return_pct", "inflation_yoy_pct")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    s = study(spark, folder)
    return md.standardize_features(s.signals(), s.monthly_fact()).select("month_start", *md.Z_COLUMNS)


def cluster_regimes(spark: SparkSession, folder: str) -> DataFrame:
    s = study(spark, folder)
    return md.cluster_regimes(md.standardize_features(s.signals(), s.monthly_fact()))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    s = study(spark, folder)
    return md.pca_projection(md.standardize_features(s.signals(), s.monthly_fact()))


def latest_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    return rp.latest_run_audit(tables.run_log(spark, folder))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return rp.run_health(rp.latest_run_audit(tables.run_log(spark, folder)))
