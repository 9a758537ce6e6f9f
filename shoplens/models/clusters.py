"""User segments learned by k-means, as an alternative to the single above-the-mean rule."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.domain import VALUE_MEASURES
from shoplens.execution import Stored, store
from shoplens.functions.columns import as_double
from shoplens.operators.histories import extract_value_measures


def cluster_users_by_value(users: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each row that has all five value measures to a ``cluster`` from 0 to ``k`` - 1.

    Measures are standardised to mean 0 and deviation 1. ``distance`` is from the mean of the
    row's own cluster, in those units.
    """
    points = _standardise_features(users)
    if points.metrics["differ"]:
        learner = KMeans(
            featuresCol="point", predictionCol="cluster", k=k, seed=seed, tol=0.01
        )
        assigned = learner.fit(points.df).transform(points.df)
    else:
        assigned = points.df.withColumn("cluster", F.lit(0))

    axes = range(len(VALUE_MEASURES))
    point, centre = F.col("point"), F.col("centre")
    centres = assigned.groupBy("cluster").agg(
        F.array(*(F.avg(point[axis]) for axis in axes)).alias("centre")
    )
    distance = F.sqrt(sum((point[axis] - centre[axis]) ** 2 for axis in axes))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "row_order", "id", "cluster", distance.alias("distance")
    )


def _standardise_features(users: DataFrame) -> Stored:
    measured = extract_value_measures(users)
    numbers = (
        (
            as_double(name) if name in measured.columns else F.lit(None).cast("double")
        ).alias(name)
        for name in VALUE_MEASURES
    )
    complete = store(
        measured.select("row_order", "id", *numbers).dropna(
            subset=list(VALUE_MEASURES)
        ),
        **{
            name: F.array(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            )
            for name in VALUE_MEASURES
        },
    )
    scores = (
        (F.col(name) - mean) / deviation if deviation and deviation > 0 else F.lit(0.0)
        for name, (mean, deviation) in complete.metrics.items()
    )
    # K-means draws its start by position. A layout that depends on the rows alone makes a rerun
    # repeat itself, on any cluster.
    n_parts = 1 + max(complete.rows // 2_000_000, min(complete.rows // 25_000, 15))
    laid_out = complete.df.repartition(n_parts, "row_order").sortWithinPartitions(
        "row_order"
    )
    point = F.array(*(F.coalesce(score, F.lit(0.0)) for score in scores))
    return store(
        laid_out.select("row_order", "id", point.alias("point")),
        differ=F.max(F.array_max("point")) > 0,
    )
