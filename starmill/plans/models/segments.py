"""K-means segmentation of passengers by travel behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import days_between
from starmill.plans.models.convergence import MAX_ITERATIONS, warn_if_not_converged
from starmill.plans.warehouse.model import PASSENGER
from starmill.scratch import materialize


def segment_passengers(
    facts: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each passenger's travel statistics and k-means ``segment``.

    The features are log ticket count and mean price, bags and lead time, each standardized to zero
    mean and unit variance. Fitting stops once no centroid moves by more than 0.01, and warns if it
    reaches ``max_iterations`` first.
    """
    lead_days = days_between(F.col("fecha_hora_reserva"), F.col("fecha_hora_salida"))
    passenger_stats = facts.groupBy(PASSENGER.foreign_key).agg(
        F.count("*").alias("tickets"),
        (F.sum("precio_ticket_usd").cast("double") / F.count("*")).alias("mean_usd"),
        F.avg("maletas_total").alias("mean_bags"),
        F.avg(lead_days).alias("mean_lead_days"),
    )
    passenger_stats = materialize(passenger_stats, "habits")

    features = [
        F.log("tickets"),
        F.col("mean_usd"),
        F.col("mean_bags"),
        F.col("mean_lead_days"),
    ]
    moments = passenger_stats.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled_features:
        return passenger_stats.withColumn("segment", F.lit(0))

    features_df = passenger_stats.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=max_iterations,
        tol=0.01,
        predictionCol="segment",
    )
    model = kmeans.fit(features_df)
    warn_if_not_converged(model.summary.numIter, max_iterations)
    return model.transform(features_df).drop("features")
