"""Claims cohort operators: stacking sources, first claim, cancer type, counts, registry link.

Patient pseudonyms compare exactly (case and spaces matter) and a NULL
pseudonym is never a patient. Per-patient choices are partial aggregates, so a
patient holding a large share of the claims does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.functions.claims import CANCER_CODES, classify_diagnosis, parse_claim_date
from staysight.operators.records import STUDY_END

PATIENT = "nir_ano_17"
STACKED_COLUMNS = (
    "source",
    "nir_ano_17",
    "exe_soi_dtd",
    "care_date",
    "dgn_pal",
    "dgn_rel",
    "cam_prs_ide",
    "ucd_ucd_cod",
    "eta_num",
    "rsa_num",
)
REGISTRY_COLUMNS = ("ben_idt_ano", "ben_dcd_dte", "ben_nai_ann", "ben_sex_cod", "ben_rng_gem")
SOURCE_RANK = {"ccam": 0, "ucd": 1}


def harmonize_columns(ccam: DataFrame) -> DataFrame:
    """Give the procedure claims the drug claims' patient column name."""
    return ccam.withColumnsRenamed({"ben_nir_psa": PATIENT})


def parse_claim_dates(ccam: DataFrame, ucd: DataFrame) -> DataFrame:
    """Every claim row with its source, patient, raw care date and parsed care date."""
    return stack_claims(ccam, ucd).select("source", PATIENT, "exe_soi_dtd", "care_date")


def stack_claims(ccam: DataFrame, ucd: DataFrame) -> DataFrame:
    """Union of procedure and drug claims by column name, tagged with their source.

    Columns missing on one side become NULL; values are copied as stored.
    """
    procedures = harmonize_columns(ccam).withColumn("source", F.lit("ccam"))
    drugs = ucd.withColumn("source", F.lit("ucd"))
    stacked = procedures.unionByName(drugs, allowMissingColumns=True)
    stacked = stacked.withColumn("care_date", parse_claim_date(F.col("exe_soi_dtd")))
    return stacked.select(*STACKED_COLUMNS)


def _nulls_last(col: str) -> list[Column]:
    return [F.col(col).isNull(), F.col(col)]


def earliest_claim(stacked: DataFrame) -> DataFrame:
    """Each patient's first claim as a whole row.

    Order: care date (NULL last), procedure before drug claims, then rsa_num,
    eta_num, cam_prs_ide, ucd_ucd_cod, dgn_pal, dgn_rel and exe_soi_dtd, NULL
    last, strings by code point. Identical repeated rows are one candidate.
    """
    rank = F.when(F.col("source") == "ccam", SOURCE_RANK["ccam"]).otherwise(SOURCE_RANK["ucd"])
    order: list[Column] = _nulls_last("care_date") + [rank]
    for col in ("rsa_num", "eta_num", "cam_prs_ide", "ucd_ucd_cod", "dgn_pal", "dgn_rel", "exe_soi_dtd"):
        order += _nulls_last(col)
    payload = F.struct(*[F.col(c) for c in STACKED_COLUMNS])
    patients = stacked.filter(F.col(PATIENT).isNotNull())
    first = patients.groupBy(PATIENT).agg(F.min_by(payload, F.struct(*order)).alias("_row"))
    return first.select("_row.*")


def claim_cancer_type(stacked: DataFrame) -> DataFrame:
    """Every claim with its cancer type from the main, else the related, diagnosis."""
    return stacked.withColumn("cancer", classify_diagnosis(F.col("dgn_pal"), F.col("dgn_rel")))


def claims_cohort(stacked: DataFrame) -> DataFrame:
    """One row per patient: the earliest claim and the cancer type of that claim alone."""
    return claim_cancer_type(earliest_claim(stacked))


def classified_patient_count(cohort: DataFrame) -> DataFrame:
    """Number of cohort patients whose earliest claim has a known cancer type."""
    known = F.col("cancer").isin(list(CANCER_CODES))
    return cohort.agg(F.count_if(known).cast("long").alias("n_patients"))


def union_claim_patients(ccam: DataFrame, ucd: DataFrame) -> DataFrame:
    """Distinct patients of either source, with the sources they appear in.

    One shuffle on the pseudonym; the map side already collapses repeats.
    """
    ids = harmonize_columns(ccam).select(PATIENT, F.lit(True).alias("_c"), F.lit(False).alias("_u"))
    ids = ids.unionByName(ucd.select(PATIENT, F.lit(False).alias("_c"), F.lit(True).alias("_u")))
    ids = ids.filter(F.col(PATIENT).isNotNull())
    return ids.groupBy(PATIENT).agg(
        F.bool_or("_c").alias("in_ccam"), F.bool_or("_u").alias("in_ucd")
    )


def source_patient_counts(patients: DataFrame) -> DataFrame:
    """Distinct patients in procedure claims, drug claims and either (three rows)."""
    totals = patients.agg(
        F.count_if("in_ccam").cast("long").alias("ccam"),
        F.count_if("in_ucd").cast("long").alias("ucd"),
        F.count(F.lit(1)).cast("long").alias("either"),
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("source"), F.col(name).alias("n_patients"))
                    for name in ("ccam", "ucd", "either")
                ]
            )
        )
    )


def approx_claim_patient_counts(ccam: DataFrame, ucd: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct patients per source and in either.

    One pass with DataSketches HLL sketches (``hll_sketch_agg``): each task
    builds a compact binary sketch of ``2**lg_k`` registers and only sketches
    are shuffled and merged. With ``lg_k`` = 14 the relative standard error is
    about 0.8%, so each estimate is within 5% of the exact count far beyond
    95% of the time; sketches ignore order and repeats, and an empty input
    estimates 0. The sketch buffer is one binary value, so the aggregation
    stays small in generated code at any precision.
    """
    a = harmonize_columns(ccam).select(F.col(PATIENT), F.lit("ccam").alias("_s"))
    b = ucd.select(F.col(PATIENT), F.lit("ucd").alias("_s"))
    ids = a.unionByName(b).filter(F.col(PATIENT).isNotNull())
    est = ids.agg(
        F.hll_sketch_agg(F.when(F.col("_s") == "ccam", F.col(PATIENT)), lg_k).alias("ccam"),
        F.hll_sketch_agg(F.when(F.col("_s") == "ucd", F.col(PATIENT)), lg_k).alias("ucd"),
        F.hll_sketch_agg(F.col(PATIENT), lg_k).alias("either"),
    )
    return est.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("source"),
                        F.hll_sketch_estimate(F.col(name)).cast("double").alias("n_patients_est"),
                    )
                    for name in ("ccam", "ucd", "either")
                ]
            )
        )
    )


def link_vital_status(stacked: DataFrame, registry: DataFrame, registry_key: str = "ben_idt_ano") -> DataFrame:
    """Every claim left-joined to the registry rows of its pseudonym, without deduplication.

    A claim matching k registry rows appears k times; NULL keys never match.
    Adaptive execution splits a hot patient's partition in this sort-merge
    join, and turns the join into a broadcast when the registry is measured
    small at run time.
    """
    reg = registry.select(*REGISTRY_COLUMNS).filter(F.col(registry_key).isNotNull())
    joined = stacked.join(reg, stacked[PATIENT] == reg[registry_key], "left")
    return joined.select(*[stacked[c] for c in STACKED_COLUMNS], *[reg[c] for c in REGISTRY_COLUMNS])


def survival_from_first_claim(cohort: DataFrame, registry: DataFrame, cutoff: str = STUDY_END) -> DataFrame:
    """``cancer``, ``time`` in days and ``event`` of each cohort patient that the registry knows.

    Time runs from the first claim to the earliest death date of the patient's
    registry rows, or to ``cutoff`` for those alive on that day.
    """
    last_day = F.to_date(F.lit(cutoff))
    deaths = registry.groupBy(F.col("ben_idt_ano").alias(PATIENT)).agg(F.min("ben_dcd_dte").alias("death"))
    known = cohort.where("cancer is not null and care_date is not null").join(deaths, PATIENT)
    died = F.coalesce(F.col("death") <= last_day, F.lit(False))
    end = F.when(died, F.col("death")).otherwise(last_day)
    return known.select("cancer", F.datediff(end, "care_date").alias("time"), died.cast("int").alias("event"))
