"""Biological profiles of infusion stays and the phenotypes they form."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.operators.models import INFUSION_CODE, coded_procedures
from staysight.operators.records import cutoff_literal
from staysight.sources import materialize

LAB = "measurement_source_value"


def infusion_lab_profiles(measurements: DataFrame, procedures: DataFrame, code: str = INFUSION_CODE) -> DataFrame:
    """Count, minimum, median, maximum and time of the peak of each lab code's results, per infusion stay.

    Repeated measurement rows count once; results without a finite value are
    left out. Results are first reduced to distinct values with their counts,
    and running counts from both ends mark the middle ones, so a stay that
    holds most results is sorted (and may spill), never gathered.
    """
    stays = coded_procedures(procedures, code).select("visit_occurrence_id").distinct()
    value = F.col("value_as_number")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    results = measurements.where(finite).join(stays, "visit_occurrence_id", "left_semi").dropDuplicates(["measurement_id"])
    values = results.groupBy("visit_occurrence_id", F.col(LAB).alias("lab"), value.alias("value")).agg(
        F.count("*").alias("n"), F.min("measurement_datetime").alias("first_time")
    )
    lab = Window.partitionBy("visit_occurrence_id", "lab")
    upto = lab.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = lab.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("below", F.sum("n").over(upto)).withColumn("above", F.sum("n").over(onward))
    # A value is a middle one if at least half of all results lie on either side of it, itself included.
    total = F.col("below") + F.col("above") - F.col("n")
    middle = F.when((2 * F.col("below") >= total) & (2 * F.col("above") >= total), F.col("value"))
    return ranked.groupBy("visit_occurrence_id", "lab").agg(
        F.sum("n").alias("n_results"),
        F.min("value").alias("min_value"),
        ((F.min(middle) + F.max(middle)) / 2).alias("median_value"),
        F.max("value").alias("max_value"),
        F.max_by("first_time", "value").alias("peak_datetime"),
    )


def lab_course(measurements: DataFrame, procedures: DataFrame, cutoff: str, code: str = INFUSION_CODE) -> DataFrame:
    """Quartiles over patients of each lab's value, by calendar days from the patient's first infusion.

    A patient has one value per lab and day, the mean of their results, so each
    patient weighs the same. Repeated measurement rows count once; results
    without a finite value or a time up to ``cutoff`` are left out. Days before the
    infusion are negative.
    """
    infusions = procedures.where(F.col("procedure_source_value") == code).groupBy("person_id").agg(
        F.min(F.to_date("procedure_datetime")).alias("infused")).where("infused IS NOT NULL")
    value, time = F.col("value_as_number"), F.col("measurement_datetime")
    usable = (time <= cutoff_literal(cutoff)) & ~F.isnan(value) & (F.abs(value) != float("inf"))
    results = measurements.where(usable).join(infusions, "person_id").dropDuplicates(["measurement_id"])
    daily = results.groupBy("person_id", F.col(LAB).alias("lab"), F.date_diff(F.to_date(time), "infused").alias("day")).agg(
        F.avg(value).alias("value"))
    quartiles = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return daily.groupBy("lab", "day").agg(F.count("*").alias("n_patients"), quartiles.alias("q")).select(
        "lab", "day", "n_patients", F.col("q")[0].alias("q1_value"), F.col("q")[1].alias("median_value"), F.col("q")[2].alias("q3_value"))


def standard_scores(profiles: DataFrame) -> DataFrame:
    """Each stay's median per lab in standard deviations from that lab's mean; 0 where all stays agree."""
    scale = profiles.groupBy("lab").agg(F.avg("median_value").alias("mean"), F.stddev_pop("median_value").alias("deviation"))
    score = F.when(F.col("deviation") > 0, (F.col("median_value") - F.col("mean")) / F.col("deviation")).otherwise(0.0)
    return profiles.join(scale, "lab").select("visit_occurrence_id", "lab", score.alias("score"))


def phenotypes(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``visit_occurrence_id``, ``n_labs`` and ``cluster`` of each stay, by k-means over its standard scores.

    A lab that the stay lacks counts as average. The list of lab codes is held
    on the driver, as are the centres, which have one number per code. An empty
    cluster starts anew at the stay that lies farthest from its centre.
    """
    scores = materialize(standard_scores(profiles))
    labs = [row.lab for row in scores.select("lab").distinct().orderBy("lab").collect()]
    if not labs:
        return scores.select("visit_occurrence_id", F.lit(0).alias("n_labs"), F.lit(0).alias("cluster"))
    by_lab = F.map_from_entries(F.collect_list(F.struct("lab", "score")))
    stays = scores.groupBy("visit_occurrence_id").agg(F.count("*").cast("int").alias("n_labs"), by_lab.alias("scores"))
    row = F.transform(F.lit(labs), lambda lab: F.coalesce(F.try_element_at("scores", lab), F.lit(0.0)))
    vectors = stays.select("visit_occurrence_id", "n_labs", row.alias("row"))
    # A fixed order of rows makes the choice of the first centres repeatable.
    vectors = materialize(vectors.orderBy("visit_occurrence_id").withColumn("features", array_to_vector("row")))
    wanted = min(k, vectors.select("row").distinct().limit(k).count())
    means = KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(vectors)
    return settle_clusters(vectors, [c.tolist() for c in means.clusterCenters()], wanted).select("visit_occurrence_id", "n_labs", "cluster")


def settle_clusters(vectors: DataFrame, centres: list[list[float]], wanted: int) -> DataFrame:
    """``vectors`` with the ``cluster`` of each ``row``: ``wanted`` clusters, each row nearest to the mean of its own.

    There must be that many distinct rows. Each pass lowers the summed squared
    distance, so the passes come to an end.
    """
    before = float("inf")
    while True:
        square = lambda x, y: (x - y) * (x - y)
        distances = F.transform(F.lit(centres), lambda c: F.aggregate(F.zip_with("row", c, square), F.lit(0.0), lambda a, b: a + b))
        placed = vectors.withColumn("distances", distances).withColumn("away", F.array_min("distances")).withColumn(
            "cluster", (F.array_position("distances", F.col("away")) - 1).cast("int"))
        groups = placed.groupBy("cluster").agg(
            Summarizer.mean(F.col("features")).alias("mean"), F.sum("away").alias("cost"), F.max(F.struct("away", "row")).alias("farthest")
        ).orderBy("cluster").collect()
        cost = sum(g.cost for g in groups)
        if len(groups) == wanted and cost >= before * (1 - 1e-14):
            return placed.drop("distances", "away")
        before, centres = cost, [g["mean"].tolist() for g in groups]
        if len(groups) < wanted:
            centres.append(list(max(g.farthest for g in groups).row))


def describe_phenotypes(clusters: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per cluster and lab: the cluster's stays, those that have the lab, and the mean of their medians."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n_stays"))
    means = profiles.join(clusters, "visit_occurrence_id").groupBy("cluster", "lab").agg(
        F.count("*").alias("n_with_lab"), F.avg("median_value").alias("mean_value")
    )
    return sizes.join(means, "cluster").select("cluster", "n_stays", "lab", "n_with_lab", "mean_value")
