"""Stay screening jobs: labelled stays, therapy classifier, patient counts, phenotype clusters.

All of them start from the 18-flag stay representation computed from the
notes and the drug lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staysight.operators import labs, models
from staysight.operators.records import STUDY_END
from staysight.plans.notes import stay_feature_frame
from staysight.sources import materialize, output_path, read_table, write_table


def stay_table(spark: SparkSession, root: str, table: str = "note") -> DataFrame:
    """The stay features, computed once and read back from the checkpoint folder."""
    return materialize(stay_feature_frame(spark, root, table))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stays of patients with a CAR-T infusion code, labelled by whether the stay carries it."""
    return models.training_labels(
        stay_table(spark, root),
        read_table(spark, root, "visit_occurrence"),
        read_table(spark, root, "procedure_occurrence"),
    )


def classify_therapy_stays(spark: SparkSession, root: str, table: str = "note") -> DataFrame:
    """Probability and decision that CAR-T therapy was received, for every stay screened by the notes of ``table``."""
    stays = stay_table(spark, root, table)
    visits = read_table(spark, root, "visit_occurrence")
    labelled = materialize(models.training_labels(stays, visits, read_table(spark, root, "procedure_occurrence")))
    return models.classify_stays(stays, labelled, visits)


def classify_reported_stays(spark: SparkSession, root: str) -> DataFrame:
    """The same decision from the reports written at the end of each stay, which tell of that stay alone."""
    return classify_therapy_stays(spark, root, "stay_report")


def therapy_receiver_counts(spark: SparkSession, root: str) -> DataFrame:
    """Screened patients, judged receivers, and their agreement with procedure codes."""
    decisions = classify_therapy_stays(spark, root)
    return models.receiver_counts(decisions, read_table(spark, root, "procedure_occurrence"))


def coded_stay_detection(spark: SparkSession, root: str) -> DataFrame:
    """Per care site, how many CAR-T-coded stays the note concepts detect, and flagged stays without the code."""
    return models.coded_stay_detection(
        stay_feature_frame(spark, root),
        read_table(spark, root, "visit_occurrence"),
        read_table(spark, root, "procedure_occurrence"),
    )


def cluster_stays(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Phenotype cluster of every screened stay from its 18 flags."""
    return models.cluster_stays(stay_table(spark, root), k, seed)


def infusion_lab_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each lab code's results per CAR-T infusion stay."""
    return labs.infusion_lab_profiles(
        read_table(spark, root, "measurement"), read_table(spark, root, "procedure_occurrence")
    )


def lab_course_after_infusion(spark: SparkSession, root: str, cutoff: str = STUDY_END) -> DataFrame:
    """Quartiles over patients of each lab value, day by day around the first CAR-T infusion."""
    return labs.lab_course(read_table(spark, root, "measurement"), read_table(spark, root, "procedure_occurrence"), cutoff)


def phenotype_infusion_stays(
    spark: SparkSession, root: str, k: int = 4, seed: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Phenotype of each CAR-T infusion stay by its lab results; stores a description of the phenotypes."""
    profiles = materialize(infusion_lab_profiles(spark, root))
    clusters = labs.phenotypes(profiles, k, seed)
    write_table(labs.describe_phenotypes(clusters, profiles), output_path(spark, "infusion_phenotypes", out_dir))
    return clusters
