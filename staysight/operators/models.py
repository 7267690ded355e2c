"""Stay screening models: labelled training set, therapy classifier, patient counts, phenotype clusters.

The 18 stay flags are the features. Labels come from procedure codes: stays
of patients with a CAR-T infusion code are labelled, and the coded stays are
the positives. Patients are split into training and held-out parts by a fixed
hash of their id, so the split does not depend on the cluster or the run.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.operators.features import FEATURES, INFUSION_CODE

HELD_OUT_BUCKETS = 5


def coded_procedures(procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """Procedure rows whose code is exactly ``code``."""
    return procedures.filter(F.col("procedure_source_value") == code)


def held_out(person: Column) -> Column:
    """About one patient in five, chosen by a fixed hash of the id."""
    return F.pmod(F.xxhash64(person), F.lit(HELD_OUT_BUCKETS)) == 0


def training_labels(stays: DataFrame, visits: DataFrame, procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """Stays of coded patients with their 18 flags and label (the stay itself carries the code)."""
    coded = coded_procedures(procedures, code)
    patients = coded.select("person_id").filter(F.col("person_id").isNotNull())
    coded_stays = coded.select("visit_occurrence_id").filter(F.col("visit_occurrence_id").isNotNull()).distinct()
    owners = visits.select("visit_occurrence_id", "person_id").filter(F.col("visit_occurrence_id").isNotNull())
    owned = stays.join(owners, "visit_occurrence_id", "inner").join(patients, "person_id", "left_semi")
    labelled = owned.join(coded_stays.withColumn("label", F.lit(True)), "visit_occurrence_id", "left")
    return labelled.select(
        "visit_occurrence_id",
        "person_id",
        F.coalesce("label", F.lit(False)).alias("label"),
        *FEATURES,
    )


def flag_code(df: DataFrame) -> Column:
    """The 18 flags packed into one integer, bit i for flag i."""
    code = F.lit(0)
    for bit, name in enumerate(FEATURES):
        code = code + F.when(F.col(name), F.lit(1 << bit)).otherwise(F.lit(0))
    return code


def _vectors(df: DataFrame) -> DataFrame:
    numeric = df.withColumns({f"_{name}": F.col(name).cast("double") for name in FEATURES})
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features").transform(numeric)


def _profiles(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct flag vectors (and ``extra`` columns) with their row counts as weights.

    There are at most 2^18 flag vectors whatever the number of stays, so the
    fit runs over a bounded table; one sorted partition makes it deterministic.
    """
    keys = [*FEATURES, *(extra or [])]
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ordered = grouped.withColumn("code", flag_code(grouped)).orderBy("code", *(extra or [])).coalesce(1)
    return _vectors(ordered)


def classify_stays(stays: DataFrame, labelled: DataFrame, visits: DataFrame) -> DataFrame:
    """Probability that therapy was received, for every screened stay.

    Logistic regression is fitted on the training patients' labelled stays.
    When it does worse on those stays than always answering their majority
    label, that constant answer is used instead. Held-out patients' labels
    take no part in either choice.
    """
    data = labelled.withColumn("label", F.col("label").cast("double"))
    train = _profiles(data.filter(~held_out(F.col("person_id"))), ["label"])
    stats = train.agg(F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("pos")).first()
    n, pos = (stats["n"] or 0.0), (stats["pos"] or 0.0)
    prior = float(pos) / n if n else 0.0
    model = None
    if n and 0 < pos < n:
        model = LogisticRegression(
            maxIter=100, regParam=0.01, featuresCol="features", labelCol="label", weightCol="weight"
        ).fit(train)
        majority = 1.0 if prior >= 0.5 else 0.0
        scored = model.transform(train)
        check = scored.agg(
            F.sum("weight").alias("n"),
            F.sum(F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0)).alias("fit_ok"),
            F.sum(F.when(F.col("label") == F.lit(majority), F.col("weight")).otherwise(0.0)).alias("base_ok"),
        ).first()
        if check["n"] and check["fit_ok"] < check["base_ok"]:
            model = None
    owners = visits.select("visit_occurrence_id", "person_id")
    targets = stays.join(owners, "visit_occurrence_id", "left").withColumn("code", flag_code(stays))
    if model is None:
        out = targets.withColumn("probability", F.lit(prior))
    else:
        profiles = model.transform(_profiles(stays)).select(
            "code", vector_to_array("probability")[1].alias("probability")
        )
        out = targets.join(profiles, "code", "left")
    return out.select(
        "visit_occurrence_id",
        "person_id",
        F.col("probability").cast("double").alias("probability"),
        (F.col("probability") >= 0.5).alias("received"),
    )


def receiver_counts(decisions: DataFrame, procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """Screened patients, receivers, coded patients and coded receivers (one row)."""
    patients = decisions.filter(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.bool_or("received").alias("receiver")
    )
    coded = coded_procedures(procedures, code).select("person_id").distinct().withColumn("coded", F.lit(True))
    marked = patients.join(coded, "person_id", "left")
    is_coded = F.coalesce(F.col("coded"), F.lit(False))
    return marked.agg(
        F.count(F.lit(1)).cast("long").alias("n_screened_patients"),
        F.count_if("receiver").cast("long").alias("n_receivers"),
        F.count_if(is_coded).cast("long").alias("n_coded_patients"),
        F.count_if(is_coded & F.col("receiver")).cast("long").alias("n_coded_receivers"),
    )


def coded_stay_detection(
    stays: DataFrame, visits: DataFrame, procedures: DataFrame, code: str = INFUSION_CODE
) -> DataFrame:
    """Per care site: infusion-coded stays, how many of them the notes flag, and flagged stays without the code.

    A coded stay is screened when one of its notes has a concept mention and
    detected when one of them has an injection mention. A stay's site is the
    smallest care site its visit rows name; stays without a site form one
    NULL-site row. Every step is keyed by stay, and the last aggregate is
    reduced map-side, so a site holding most stays costs one row per task.
    """
    coded = (
        coded_procedures(procedures, code)
        .select("visit_occurrence_id")
        .filter(F.col("visit_occurrence_id").isNotNull())
        .distinct()
        .withColumn("coded", F.lit(True))
    )
    flagged = stays.select("visit_occurrence_id", "injection").withColumn("screened", F.lit(True))
    sites = visits.filter(F.col("visit_occurrence_id").isNotNull()).groupBy("visit_occurrence_id").agg(
        F.min("care_site_id").alias("care_site_id")
    )
    both = coded.join(flagged, "visit_occurrence_id", "full").join(sites, "visit_occurrence_id", "left")
    is_coded = F.coalesce(F.col("coded"), F.lit(False))
    injected = F.coalesce(F.col("injection"), F.lit(False))
    counted = both.groupBy("care_site_id").agg(
        F.count_if(is_coded).cast("long").alias("n_coded_stays"),
        F.count_if(is_coded & F.coalesce(F.col("screened"), F.lit(False))).cast("long").alias("n_screened"),
        F.count_if(is_coded & injected).cast("long").alias("n_detected"),
        F.count_if(~is_coded & injected).cast("long").alias("n_uncoded_detected"),
    )
    return counted.withColumn(
        "recall", F.try_divide(F.col("n_detected").cast("double"), F.col("n_coded_stays").cast("double"))
    )


def cluster_stays(stays: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Phenotype cluster of each stay from its 18 flags (k-means run to convergence).

    The fit runs over the distinct flag vectors weighted by their stay counts,
    which is the same objective. With tolerance 0 Lloyd's iterations stop only
    when no centre moves, so each centre is the mean of its stays and every
    stay sits with its nearest centre; equal vectors share a cluster.
    """
    profiles = _profiles(stays)
    model = KMeans(
        k=k, seed=seed, maxIter=300, tol=0.0, featuresCol="features", predictionCol="cluster", weightCol="weight"
    ).fit(profiles)
    assigned = model.transform(profiles).select("code", F.col("cluster").cast("int").alias("cluster"))
    return stays.withColumn("code", flag_code(stays)).join(assigned, "code", "left").select(
        "visit_occurrence_id", "cluster"
    )

