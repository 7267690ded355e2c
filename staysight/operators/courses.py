"""The treatment course of each CAR-T patient, from apheresis to infusion, out of notes and procedure codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.operators.features import affirmed
from staysight.operators.models import INFUSION_CODE


def treatment_courses(
    screening: DataFrame, procedures: DataFrame, visits: DataFrame, persons: DataFrame, code: str = INFUSION_CODE
) -> DataFrame:
    """One row per patient with a dated infusion: its stay, the steps that led to it, and how long they took.

    The infusion is the patient's first coded one. Apheresis and lymphodepletion
    are the last ones not after it that the notes affirm with a date; a bridging
    therapy counts whenever it is affirmed.
    """
    coded = procedures.where((F.col("procedure_source_value") == code) & F.col("procedure_datetime").isNotNull())
    first = F.min_by(F.struct(F.to_date("procedure_datetime").alias("infusion_date"), "visit_occurrence_id"),
                     F.struct("procedure_datetime", "procedure_occurrence_id"))
    infusions = coded.groupBy("person_id").agg(first.alias("i")).select("person_id", "i.*")
    told = screening.where(affirmed()).select("person_id", "label", "ent_date").join(infusions, "person_id")
    last = lambda label: F.max(F.when((F.col("label") == label) & (F.col("ent_date") <= F.col("infusion_date")), F.col("ent_date")))
    steps = told.groupBy("person_id").agg(
        last("apherese").alias("apheresis_date"), last("lymphodepletion").alias("lymphodepletion_date"),
        F.bool_or(F.col("label") == "bridge").alias("bridged"))
    days = F.date_diff(F.to_date("visit_end_datetime"), F.to_date("visit_start_datetime")).alias("stay_days")
    stays = visits.select("visit_occurrence_id", days)
    return infusions.join(persons.select("person_id", "lib_hop"), "person_id", "left").join(
        stays, "visit_occurrence_id", "left").join(steps, "person_id", "left").select(
        "person_id", "lib_hop", "infusion_date", "visit_occurrence_id", "stay_days", "apheresis_date", "lymphodepletion_date",
        F.date_diff("infusion_date", "apheresis_date").alias("vein_to_vein_days"), F.coalesce("bridged", F.lit(False)).alias("bridged"))


def describe_courses(courses: DataFrame) -> DataFrame:
    """Per hospital site: patients, the share bridged, and the medians of vein-to-vein time and stay length."""
    return courses.groupBy("lib_hop").agg(
        F.count("*").alias("n_patients"), F.avg(F.col("bridged").cast("int")).alias("share_bridged"),
        F.median("vein_to_vein_days").alias("median_vein_to_vein_days"), F.median("stay_days").alias("median_stay_days"))
