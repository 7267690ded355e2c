"""Claims jobs: cohort of first claims with cancer type, counts, and vital status.

The cohort job writes the cohort table and its two count reports; the vital
status job writes every claim linked to the beneficiary registry. Both replace
earlier output when rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import claims as ops
from staysight.operators import survival
from staysight.sources import output_path, read_table, write_table


def _stacked(spark: SparkSession, root: str) -> DataFrame:
    return ops.stack_claims(read_table(spark, root, "ccam"), read_table(spark, root, "ucd"))


def parse_claim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Care date of every claim, parsed from its raw text."""
    return ops.parse_claim_dates(read_table(spark, root, "ccam"), read_table(spark, root, "ucd"))


def stack_claims(spark: SparkSession, root: str) -> DataFrame:
    """Procedure and drug claims under shared column names."""
    return _stacked(spark, root)


def union_claim_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients of either claim source with their source flags."""
    return ops.union_claim_patients(read_table(spark, root, "ccam"), read_table(spark, root, "ucd"))


def source_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per claim source and in either."""
    return ops.source_patient_counts(union_claim_patients(spark, root))


def approx_claim_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct patient estimates per claim source and in either."""
    return ops.approx_claim_patient_counts(read_table(spark, root, "ccam"), read_table(spark, root, "ucd"))


def earliest_claim(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's first claim across both sources."""
    return ops.earliest_claim(_stacked(spark, root))


def claim_cancer_type(spark: SparkSession, root: str) -> DataFrame:
    """Every claim with its cancer type."""
    return ops.claim_cancer_type(_stacked(spark, root))


def classified_patient_count(spark: SparkSession, root: str) -> DataFrame:
    """Cohort patients whose earliest claim carries a known cancer type."""
    return ops.classified_patient_count(ops.claims_cohort(_stacked(spark, root)))


@dataclass
class CohortTables:
    """The stored cohort and its count reports."""

    cohort: DataFrame
    source_counts: DataFrame
    classified_count: DataFrame


def build_claims_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> CohortTables:
    """Write the claims cohort and its patient counts per source and with a known cancer."""
    cohort = write_table(ops.claims_cohort(_stacked(spark, root)), output_path(spark, "claims_cohort", out_dir))
    counts = write_table(source_patient_counts(spark, root), output_path(spark, "claims_patient_counts", out_dir))
    classified = write_table(
        ops.classified_patient_count(cohort), output_path(spark, "claims_classified_count", out_dir)
    )
    return CohortTables(cohort, counts, classified)


def claims_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The stored claims cohort: one earliest claim per patient, with cancer type."""
    return build_claims_cohort(spark, root, out_dir).cohort


def cohort_vital_status(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All claims with the registry's vital status, written as the linked table."""
    linked = ops.link_vital_status(_stacked(spark, root), read_table(spark, root, "ir_ben_r"))
    return write_table(linked, output_path(spark, "cohort_vital_status", out_dir))


def claims_survival_by_cancer(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier survival from the first CAR-T claim, per cancer type."""
    cohort = ops.claims_cohort(_stacked(spark, root))
    times = ops.survival_from_first_claim(cohort, read_table(spark, root, "ir_ben_r"))
    curves = survival.kaplan_meier(times, site_col="cancer")
    return curves.withColumn("time", F.col("time").cast("int")).drop("time_years")
