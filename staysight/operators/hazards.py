"""Proportional-hazards regression: what age, sex and hospital site each do to survival.

Patients are first reduced to distinct profiles, which are partitioned by ranges
of time. Each evaluation of the likelihood takes two passes over them: one sums
the weights of each partition, the other works through the partition's own event
times, given the sums of all later partitions. Only such sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.survival import Z_95
from staysight.sources import materialize

RESULT = (
    "covariate string, n_patients long, n_events long, coefficient double, hazard_ratio double, "
    "lower double, upper double, p_value double"
)


def survival_profiles(survival: DataFrame, persons: DataFrame, followup: DataFrame) -> DataFrame:
    """Number ``n`` of patients per ``time``, ``event``, ``age``, ``male`` and ``site``.

    Age is taken in calendar years at the first stay. Patients without a finite
    time of at least 0, a site, a sex of M or F, a year of birth or a first stay are
    left out, and so are sites without an event.
    """
    people = persons.where(F.col("gender_source_value").isin("M", "F")).dropDuplicates(["person_id"]).select(
        "person_id", "year_of_birth", (F.col("gender_source_value") == "M").cast("int").alias("male"))
    starts = followup.where("t0 IS NOT NULL").select("person_id", F.year("t0").alias("start_year"))
    timed = survival.where((F.col("time") >= 0) & (F.col("time") < float("inf")) & F.col("lib_hop").isNotNull())
    rows = timed.join(people, "person_id").join(starts, "person_id").where("year_of_birth IS NOT NULL")
    profiles = materialize(
        rows.groupBy("time", "event", (F.col("start_year") - F.col("year_of_birth")).alias("age"), "male", F.col("lib_hop").alias("site"))
        .agg(F.count("*").alias("n")))
    return profiles.join(profiles.where("event = 1").select("site").distinct(), "site", "left_semi")


@dataclass
class _Model:
    """Profiles whose sites are numbered from the reference site, and the scale of their ages."""

    profiles: DataFrame
    n_sites: int
    age_mean: float
    age_deviation: float

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        at_site = rows["site"].to_numpy()[:, None] == np.arange(1, self.n_sites)
        return np.column_stack([(rows["age"] - self.age_mean) / self.age_deviation, rows["male"], at_site]).astype(float)


def _over_partitions(model: _Model, compute) -> list[tuple[float, np.ndarray]]:
    """The numbers that ``compute`` finds in each partition, with the partition's first time, in order of time."""
    n_sites, mean, deviation = model.n_sites, model.age_mean, model.age_deviation

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            rows = pd.concat(parts).sort_values("time")
            values = compute(rows, _Model(None, n_sites, mean, deviation).design(rows))
            yield pd.DataFrame({"time": [rows["time"].iloc[0]], "values": [values]})

    found = model.profiles.mapInPandas(run, "time double, values array<double>").collect()
    return sorted(((row["time"], np.array(row["values"])) for row in found), key=lambda part: part[0])


def _tie_sums(risk: float, dying: float, d: int) -> tuple[float, ...]:
    """Sums over the ``d`` events at one time, each of which sees a smaller share of the dying at risk."""
    f = np.arange(d) / d
    left = risk - f * dying
    return np.log(left).sum(), (1 / left).sum(), (f / left).sum(), (left**-2).sum(), (f / left**2).sum(), ((f / left) ** 2).sum()


def likelihood(model: _Model, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood with Efron's handling of ties, its gradient and the observed information."""
    p = len(beta)

    def weigh(rows: pd.DataFrame, x: np.ndarray) -> np.ndarray:
        w = rows["n"].to_numpy() * np.exp(x @ beta)
        return np.append(w.sum(), w @ x)

    totals = _over_partitions(model, weigh)
    later, running = {}, np.zeros(p + 1)
    for time, sums in reversed(totals):
        later[time] = running
        running = running + sums

    def derive(rows: pd.DataFrame, x: np.ndarray) -> np.ndarray:
        times, first, at = np.unique(rows["time"].to_numpy(), return_index=True, return_inverse=True)
        n, event = rows["n"].to_numpy(), rows["event"].to_numpy()
        w = n * np.exp(x @ beta)
        weighted = np.column_stack([w, w[:, None] * x])
        risk = np.cumsum(np.add.reduceat(weighted, first)[::-1], axis=0)[::-1] + later[times[0]]
        dying = np.add.reduceat(weighted * event[:, None], first)
        deaths = np.add.reduceat(n * event, first)
        ties = [_tie_sums(r, e, int(d)) if d else (0.0,) * 6 for r, e, d in zip(risk[:, 0], dying[:, 0], deaths)]
        logs, a, b, aa, ab, bb = np.array(ties).T
        r, e = risk[:, 1:], dying[:, 1:]
        value = (n * event) @ (x @ beta) - logs.sum()
        gradient = (n * event) @ x - a @ r + b @ e
        # A profile is at risk at each event time up to its own.
        spread = x.T @ (x * (w * np.cumsum(a)[at] - w * event * b[at])[:, None])
        mixed = r.T @ (ab[:, None] * e)
        information = spread - r.T @ (aa[:, None] * r) + mixed + mixed.T - e.T @ (bb[:, None] * e)
        return np.concatenate([[value, a.sum()], gradient, information.ravel(), (x.T @ (w[:, None] * x)).ravel()])

    value, earlier, gradient, information = 0.0, 0.0, np.zeros(p), np.zeros((p, p))
    for _, found in _over_partitions(model, derive):
        own, whole = found[2 + p :].reshape(2, p, p)
        value, gradient = value + found[0], gradient + found[2 : 2 + p]
        information = information + own + earlier * whole
        earlier += found[1]
    return value, gradient, information


def _maximum(model: _Model) -> tuple[np.ndarray, np.ndarray] | None:
    """Coefficients and their covariance by Newton's method, or None without a unique finite maximum.

    Where the likelihood keeps rising towards infinite coefficients, or does not
    depend on some of them, the information vanishes in that direction.
    """
    beta = np.zeros(model.n_sites + 1)
    value, gradient, information = likelihood(model, beta)
    while True:
        scale = np.linalg.eigvalsh(information)
        if not scale[0] > max(1e-7, 1e-12 * scale[-1]):
            return None
        step = np.linalg.solve(information, gradient)
        if gradient @ step < 1e-12:
            return beta + step, np.linalg.inv(likelihood(model, beta + step)[2])
        while True:
            tried = likelihood(model, beta + step)
            if tried[0] >= value - 1e-12 * abs(value):
                break
            step = step / 2
        beta, (value, gradient, information) = beta + step, tried


def hazard_ratios(profiles: DataFrame) -> DataFrame:
    """Effect of age (per year), male sex and each site on the hazard, with 95% bounds.

    ``profiles`` is what ``survival_profiles`` returns. Sites are compared with the
    one that has most patients (the first by name among equals). Without a unique
    finite maximum of the likelihood the estimates are NULL.
    """
    spark = profiles.sparkSession
    sizes = profiles.groupBy("site").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("event")).alias("events"),
        F.sum(F.col("n") * F.col("age")).alias("age"), F.sum(F.col("n") * F.col("age") * F.col("age")).alias("squares"),
    ).collect()
    n, events = sum(s.n for s in sizes), sum(s.events for s in sizes)
    sites = [s.site for s in sorted(sizes, key=lambda s: (-s.n, s.site))]
    names = ["age", "male", *(f"site {s}" for s in sorted(sites[1:]))]
    found = None
    if sites:
        order = F.array_position(F.lit([sites[0], *sorted(sites[1:])]), F.col("site")) - 1
        mean = sum(s.age for s in sizes) / n
        deviation = math.sqrt(max(sum(s.squares for s in sizes) / n - mean**2, 0.0)) or 1.0
        ranged = materialize(profiles.withColumn("site", order).repartitionByRange("time"))
        model = _Model(ranged, len(sites), mean, deviation)
        found = _maximum(model)
    rows = []
    for i, name in enumerate(names):
        estimates = [None] * 5
        if found:
            unit = model.age_deviation if name == "age" else 1.0
            effect, error = found[0][i] / unit, math.sqrt(found[1][i, i]) / unit
            bounds = [math.exp(effect + side * Z_95 * error) for side in (0, -1, 1)]
            estimates = [float(effect), *bounds, math.erfc(abs(effect / error) / math.sqrt(2))]
        rows.append((name, n, events, *estimates))
    return spark.createDataFrame(rows, RESULT)
