"""Follow-up, endpoints and time-to-event per patient.

Every per-patient summary is an aggregate keyed by ``person_id``; the joins
that assemble them meet sides that are already hash-partitioned on that key,
so the follow-up table costs one exchange per input table and no more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.operators.records import STUDY_END, cutoff_filter, first_visit_per_person

DEATH = "fail_death_dtsort"
PALLIATIVE = "fail_soin_palliatif_dtsort"
DAYS_PER_YEAR = 365.25


def _latest_time(df: DataFrame, time_col: str, alias: str, cutoff: str) -> DataFrame:
    kept = cutoff_filter(df, time_col, cutoff).filter(F.col("person_id").isNotNull())
    return kept.groupBy("person_id").agg(F.max(time_col).alias(alias))


def latest_news(*times: Column) -> Column:
    """The latest of several times, skipping NULLs; NULL when all are NULL."""
    return F.greatest(*times)


def followup_days(t0: Column, news: Column) -> Column:
    """Calendar days from the date of ``t0`` to the date of ``news``."""
    return F.datediff(F.to_date(news), F.to_date(t0))


def follow_up(
    persons: DataFrame,
    visits: DataFrame,
    notes: DataFrame,
    measurements: DataFrame,
    cutoff: str = STUDY_END,
) -> DataFrame:
    """One row per person: index stay, last activity per source, latest news, follow-up days.

    Death is not capped by the cutoff. A person with no activity is kept with
    NULL follow-up. Repeated input rows change nothing, since every summary is a
    min or max.
    """
    people = persons.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.first("lib_hop").alias("lib_hop"), F.first("death_datetime").alias("death_datetime")
    )
    first = first_visit_per_person(visits.filter(F.col("person_id").isNotNull()), cutoff)
    last_visit = _latest_time(visits, "visit_end_datetime", "last_visit_end", cutoff)
    last_note = _latest_time(notes, "note_datetime", "last_note_datetime", cutoff)
    last_lab = _latest_time(measurements, "measurement_datetime", "last_measurement_datetime", cutoff)
    joined = (
        people.join(first, "person_id", "left")
        .join(last_visit, "person_id", "left")
        .join(last_note, "person_id", "left")
        .join(last_lab, "person_id", "left")
    )
    news = latest_news(
        F.col("last_visit_end"),
        F.col("last_note_datetime"),
        F.col("last_measurement_datetime"),
        F.col("death_datetime"),
    )
    return joined.select(
        "person_id",
        "lib_hop",
        "t0",
        "first_visit_occurrence_id",
        "last_visit_end",
        "last_note_datetime",
        "last_measurement_datetime",
        "death_datetime",
        news.alias("latest_news"),
        followup_days(F.col("t0"), news).cast("int").alias("followup_time_in_days"),
    )


def _happened(value: Column) -> Column:
    """An endpoint value that counts: 0, NULL and NaN mean the event did not happen."""
    return F.when(value.isNull() | F.isnan(value) | (value == 0), F.lit(None).cast("double")).otherwise(value)


def first_event(death: Column, palliative: Column) -> tuple[Column, Column]:
    """Time and column name of the earlier endpoint; death wins a tie; NULLs without one."""
    d = _happened(death)
    p = _happened(palliative)
    name = (
        F.when(d.isNotNull() & (p.isNull() | (d <= p)), F.lit(DEATH))
        .when(p.isNotNull(), F.lit(PALLIATIVE))
    )
    return F.least(d, p), name


def first_endpoint(endpoints: DataFrame) -> DataFrame:
    """One row per patient of the endpoint table with the earlier of death and palliative care."""
    distinct = endpoints.filter(F.col("person_id").isNotNull()).dropDuplicates(["person_id"])
    time, name = first_event(F.col(DEATH), F.col(PALLIATIVE))
    return distinct.select("person_id", "lib_hop", time.alias("event_time"), name.alias("event_name"))


def time_to_event(endpoints: DataFrame, followup: DataFrame) -> DataFrame:
    """Survival time in days and event flag: the first endpoint, else censoring at latest news.

    Endpoints are not capped by the cutoff. Negative times are kept here and
    left out by the curve fits.
    """
    events = first_endpoint(endpoints)
    censor = followup.select("person_id", F.col("followup_time_in_days").cast("double").alias("_censor"))
    joined = events.join(censor, "person_id", "left")
    has_event = F.col("event_time").isNotNull()
    time = F.when(has_event, F.col("event_time")).otherwise(F.col("_censor"))
    return joined.select(
        "person_id",
        "lib_hop",
        time.alias("time"),
        (time / F.lit(DAYS_PER_YEAR)).alias("time_years"),
        F.when(has_event, 1).otherwise(0).cast("int").alias("event"),
    )


def describe_cohort(persons: DataFrame, followup: DataFrame) -> DataFrame:
    """Descriptive statistics per site: counts, deaths, age at index stay, follow-up.

    The median is exact (the mean of the two middle values for an even count);
    its aggregate keeps one counter per distinct day count, which stays small
    whatever the number of patients.
    """
    people = persons.filter(F.col("person_id").isNotNull()).dropDuplicates(["person_id"])
    fu = followup.select("person_id", "t0", "followup_time_in_days")
    joined = people.join(fu, "person_id", "left")
    age = F.when(F.col("t0").isNotNull(), F.year("t0") - F.col("year_of_birth"))
    days = F.col("followup_time_in_days")
    return joined.groupBy("lib_hop").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.count("death_datetime").alias("n_deceased"),
        F.count("t0").alias("n_with_t0"),
        F.avg(age).cast("double").alias("mean_age_at_t0"),
        F.avg(days).cast("double").alias("mean_followup_days"),
        F.median(days).cast("double").alias("median_followup_days"),
    )
