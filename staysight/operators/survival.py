"""Kaplan-Meier curves, confidence bands, censor marks and at-risk tables.

Rows are first aggregated to one row per site and distinct time, so the
windows that follow run over at most (sites x distinct times) rows whatever
the number of patients. All sites are fitted in one grouped plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.operators.followup import DAYS_PER_YEAR
from staysight.sources import materialize

Z_95 = 1.959964
DEFAULT_TICKS = (0.0, 1.0, 2.0, 3.0, 4.0, 5.0)


def select_strata(
    survival: DataFrame, sites: Sequence[str] | None = None, site_col: str = "lib_hop"
) -> DataFrame:
    """Rows that enter the fit: non-null site (optionally among ``sites``), time >= 0."""
    kept = survival.filter(
        F.col(site_col).isNotNull() & F.col("time").isNotNull() & (F.col("time") >= 0)
    )
    if sites is not None:
        kept = kept.filter(F.col(site_col).isin(list(sites)))
    return kept.select(site_col, F.col("time").cast("double").alias("time"), F.col("event").cast("int").alias("event"))


def kaplan_meier(
    survival: DataFrame, sites: Sequence[str] | None = None, site_col: str = "lib_hop"
) -> DataFrame:
    """Product-limit survival per site and distinct time, with 95% log-log bands.

    ``n_at_risk`` counts rows with time >= t, including those censored at t.
    With G the running Greenwood sum and w = z sqrt(G) / |ln S|, the bounds are
    S^exp(w) and S^exp(-w); both equal S where S is 1, and 0 once S reaches 0.
    """
    rows = select_strata(survival, sites, site_col)
    per_time = rows.groupBy(site_col, "time").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("event").cast("long").alias("n_events"),
    )
    per_time = per_time.withColumn("n_censored", F.col("_n") - F.col("n_events"))
    later = Window.partitionBy(site_col).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    upto = Window.partitionBy(site_col).orderBy("time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_risk = per_time.withColumn("n_at_risk", F.sum("_n").over(later).cast("long"))
    factor = F.lit(1.0) - F.col("n_events") / F.col("n_at_risk")
    greenwood_term = F.try_divide(
        F.col("n_events").cast("double"),
        (F.col("n_at_risk") * (F.col("n_at_risk") - F.col("n_events"))).cast("double"),
    )
    curve = at_risk.withColumn("survival", F.product(factor).over(upto)).withColumn(
        "_g", F.sum(F.coalesce(greenwood_term, F.lit(0.0))).over(upto)
    )
    s = F.col("survival")
    w = F.lit(Z_95) * F.sqrt(F.col("_g")) / F.abs(F.log(s))
    lower = F.when(s <= 0, F.lit(0.0)).when(s >= 1, s).otherwise(F.pow(s, F.exp(w)))
    upper = F.when(s <= 0, F.lit(0.0)).when(s >= 1, s).otherwise(F.pow(s, F.exp(-w)))
    return curve.select(
        site_col,
        "time",
        (F.col("time") / F.lit(DAYS_PER_YEAR)).alias("time_years"),
        "n_at_risk",
        "n_events",
        F.col("n_censored").cast("long").alias("n_censored"),
        s.alias("survival"),
        lower.alias("lower"),
        upper.alias("upper"),
    )


def censor_marks(curves: DataFrame, site_col: str = "lib_hop") -> DataFrame:
    """Times at which patients were censored, with the curve's value there."""
    return curves.filter(F.col("n_censored") > 0).select(
        site_col, "time", "time_years", "n_censored", "survival"
    )


def at_risk_table(
    survival: DataFrame,
    sites: Sequence[str] | None = None,
    ticks: Sequence[float] = DEFAULT_TICKS,
    site_col: str = "lib_hop",
) -> DataFrame:
    """Per site and tick (years): at risk, remaining, and events and censorings so far.

    Rows are reduced to distinct times first; the tick list is exploded onto
    that small table, so every site gets every tick.
    """
    rows = select_strata(survival, sites, site_col).withColumn(
        "time_years", F.col("time") / F.lit(DAYS_PER_YEAR)
    )
    per_time = rows.groupBy(site_col, "time_years").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("event").cast("long").alias("_d")
    )
    tick_array = F.array(*[F.lit(float(t)) for t in ticks])
    crossed = per_time.withColumn("tick", F.explode(tick_array))
    y = F.col("time_years")
    t = F.col("tick")
    return crossed.groupBy(site_col, "tick").agg(
        F.sum(F.when(y >= t, F.col("_n")).otherwise(0)).cast("long").alias("at_risk"),
        F.sum(F.when(y > t, F.col("_n")).otherwise(0)).cast("long").alias("remaining"),
        F.sum(F.when(y <= t, F.col("_d")).otherwise(0)).cast("long").alias("events"),
        F.sum(F.when(y <= t, F.col("_n") - F.col("_d")).otherwise(0)).cast("long").alias("censored"),
    )


@F.pandas_udf(T.DoubleType())
def _chi2_tail(chi2: pd.Series) -> pd.Series:
    """Probability that a chi-square variable with one degree of freedom exceeds each value."""
    return chi2.map(lambda x: math.erfc(math.sqrt(x / 2)), na_action="ignore")


def log_rank(survival: DataFrame, site_col: str = "lib_hop") -> DataFrame:
    """Log-rank test of equal survival for each pair of sites.

    Rows are reduced to sites and distinct times first. That small table is
    then repeated once per other site; the list of sites is held on the driver,
    since the result has a row for each pair of them anyway.
    """
    rows = select_strata(survival, None, site_col)
    per_time = materialize(rows.groupBy(F.col(site_col).alias("site"), "time").agg(
        F.count("*").alias("n"), F.sum("event").cast("long").alias("d")))
    sites = [row.site for row in per_time.select("site").distinct().collect()]
    others = F.lit(sites) if sites else F.array().cast("array<string>")
    paired = per_time.withColumn("other", F.explode(others)).where("site != other")
    first = F.col("site") < F.col("other")
    sides = paired.groupBy(
        F.least("site", "other").alias("site_a"), F.greatest("site", "other").alias("site_b"), "time"
    ).agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"),
        F.sum(F.when(first, F.col("n")).otherwise(0)).alias("n_a"), F.sum(F.when(first, F.col("d")).otherwise(0)).alias("d_a"),
    )
    onward = Window.partitionBy("site_a", "site_b").orderBy(F.desc("time")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    at_risk = sides.withColumn("at_risk", F.sum("n").over(onward)).withColumn("share", F.sum("n_a").over(onward) / F.col("at_risk"))
    spread = F.col("d") * F.col("share") * (1 - F.col("share")) * (F.col("at_risk") - F.col("d"))
    tested = at_risk.groupBy("site_a", "site_b").agg(
        F.sum("n_a").alias("n_a"),
        (F.sum("n") - F.sum("n_a")).alias("n_b"),
        F.sum("d_a").alias("events_a"),
        (F.sum("d") - F.sum("d_a")).alias("events_b"),
        F.sum(F.col("d") * F.col("share")).alias("expected_a"),
        F.sum(F.coalesce(F.try_divide(spread, F.col("at_risk") - 1), F.lit(0.0))).alias("variance"),
    )
    chi2 = F.when(F.col("variance") > 0, F.pow(F.col("events_a") - F.col("expected_a"), 2.0) / F.col("variance"))
    return tested.withColumn("chi2", chi2).withColumn("p_value", _chi2_tail("chi2")).drop("variance")
