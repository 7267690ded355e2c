"""Claims operators on built rows: approximate counts, dates, cancer types."""

from __future__ import annotations

import os

from staysight.operators import claims as ops
from staysight.plans import claims
from staysight.sources import read_table


def test_approx_counts_are_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd", "sf0.1"):
        root = os.path.join(data_root, folder)
        exact = {r.source: r.n_patients for r in claims.source_patient_counts(spark, root).collect()}
        est = {r.source: r.n_patients_est for r in claims.approx_claim_patient_counts(spark, root).collect()}
        assert set(est) == {"ccam", "ucd", "either"}
        for source, n in exact.items():
            assert abs(est[source] - n) <= 0.05 * n, (folder, source)


def test_approx_counts_ignore_repeats_and_estimate_empty_as_zero(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    ccam = read_table(spark, root, "ccam")
    ucd = read_table(spark, root, "ucd")
    once = {r.source: r.n_patients_est for r in ops.approx_claim_patient_counts(ccam, ucd).collect()}
    twice = {
        r.source: r.n_patients_est
        for r in ops.approx_claim_patient_counts(ccam.unionByName(ccam), ucd.orderBy("rsa_num")).collect()
    }
    assert once == twice
    empty = {r.source: r.n_patients_est for r in ops.approx_claim_patient_counts(ccam.limit(0), ucd.limit(0)).collect()}
    assert empty == {"ccam": 0.0, "ucd": 0.0, "either": 0.0}


def test_care_date_and_cancer_type_on_built_rows(spark, data_root):
    schema = read_table(spark, os.path.join(data_root, "sf0.001"), "ccam").schema
    # Made-up claims covering the date and code variants.
    rows = [
        ("P1", "2021-03-04", "C833", None, "A", "E", "R1"),
        ("P1", "2021-3-4 10:00:00", "Z511", "C910", "A", "E", "R2"),
        ("P2", "04/03/2021", "C900", "C833", "A", "E", "R3"),
        ("P2 ", "2021-02-30", "c833", "C8330", "A", "E", "R4"),
        (None, " 2021-03-04", None, None, "A", "E", "R5"),
        ("P3", "", "C83", "C902", "A", "E", "R6"),
        ("P4", None, None, None, "A", "E", "R7"),
    ]
    ccam = spark.createDataFrame(rows, schema)
    ucd = read_table(spark, os.path.join(data_root, "sf0.001"), "ucd").limit(0)
    typed = ops.claim_cancer_type(ops.stack_claims(ccam, ucd))
    got = {r.rsa_num: (str(r.care_date) if r.care_date else None, r.cancer) for r in typed.collect()}
    assert got == {
        "R1": ("2021-03-04", "lymphome"),
        "R2": ("2021-03-04", "lal"),
        "R3": (None, "myelome"),
        "R4": (None, None),
        "R5": (None, None),
        "R6": (None, "myelome"),
        "R7": (None, None),
    }
