"""Outcome jobs: follow-up, time-to-event and survival curves per hospital site.

Each job takes the Spark session and the warehouse folder holding the input
tables, and returns a DataFrame. Jobs that store a table also take an output
folder (default: the session's warehouse folder).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import followup as fu
from staysight.operators import hazards, records, survival
from staysight.sources import materialize, output_path, read_table, write_table


def _follow_up_frame(spark: SparkSession, root: str) -> DataFrame:
    return fu.follow_up(
        read_table(spark, root, "person").select("person_id", "lib_hop", "death_datetime"),
        read_table(spark, root, "visit_occurrence"),
        read_table(spark, root, "note").select("person_id", "note_datetime"),
        read_table(spark, root, "measurement").select("person_id", "measurement_datetime"),
    )


def patient_follow_up(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Index stay, latest news and follow-up days per patient, written as the follow-up table."""
    return write_table(_follow_up_frame(spark, root), output_path(spark, "follow_up", out_dir))


def last_visit_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest stay by stay end, up to the study end."""
    return records.last_visit_per_person(read_table(spark, root, "visit_occurrence"))


def last_note_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest note up to the study end, text included."""
    return records.last_note_per_person(read_table(spark, root, "note"))


def last_measurement_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's latest lab result up to the study end."""
    return records.last_measurement_per_person(read_table(spark, root, "measurement"))


def first_visit_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's index stay and its start (T0)."""
    return records.first_visit_per_person(read_table(spark, root, "visit_occurrence"))


def first_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """The earlier of death and palliative care per patient of the endpoint table."""
    return fu.first_endpoint(read_table(spark, root, "endpoints"))


def time_to_event(spark: SparkSession, root: str) -> DataFrame:
    """Survival time and event per patient: first endpoint, else censoring at latest news."""
    return fu.time_to_event(read_table(spark, root, "endpoints"), _follow_up_frame(spark, root))


def site_survival_curves(
    spark: SparkSession, root: str, sites: Sequence[str] | None = None
) -> DataFrame:
    """Kaplan-Meier survival without palliative care per site, with 95% log-log bands."""
    return survival.kaplan_meier(time_to_event(spark, root), sites)


def censor_marks(spark: SparkSession, root: str, sites: Sequence[str] | None = None) -> DataFrame:
    """Censoring times on each site's curve, with the curve's value there."""
    return survival.censor_marks(site_survival_curves(spark, root, sites))


def at_risk_table(
    spark: SparkSession,
    root: str,
    sites: Sequence[str] | None = None,
    ticks: Sequence[float] = survival.DEFAULT_TICKS,
) -> DataFrame:
    """Patients at risk, events and censorings per site and tick in years."""
    return survival.at_risk_table(time_to_event(spark, root), sites, ticks)


def compare_site_survival(spark: SparkSession, root: str) -> DataFrame:
    """Log-rank test of survival without palliative care for each pair of hospital sites."""
    return survival.log_rank(time_to_event(spark, root))


def survival_risk_factors(spark: SparkSession, root: str) -> DataFrame:
    """Effects of age, sex and hospital site on survival without palliative care.

    Comparing sites in one regression accounts for the mix of patients they treat.
    """
    followup = materialize(_follow_up_frame(spark, root))
    survived = fu.time_to_event(read_table(spark, root, "endpoints"), followup)
    return hazards.hazard_ratios(hazards.survival_profiles(survived, read_table(spark, root, "person"), followup))


def describe_cohort_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Counts, deaths, age at index stay and follow-up per hospital site."""
    persons = read_table(spark, root, "person")
    return fu.describe_cohort(persons, _follow_up_frame(spark, root))
