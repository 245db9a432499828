"""Popularity-based recommendations of destinations a passenger has not yet visited."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.plans.warehouse.model import DESTINATION, ORIGIN, PASSENGER
from starmill.scratch import materialize


def recommend_destinations(facts: DataFrame, k: int = 5) -> DataFrame:
    """Recommend up to ``k`` new destinations per passenger, ranked by ``posicion`` (1 is best).

    A passenger's home airport is the origin of their first trip. Destinations are ranked by
    distinct visitors from that airport, falling back to overall popularity. This avoids pairwise
    passenger comparisons, and array sizes are bounded by the number of airports.
    """
    first_trip = F.min(F.struct("fecha_hora_salida", ORIGIN.foreign_key))
    passengers = facts.groupBy(PASSENGER.foreign_key).agg(
        first_trip[ORIGIN.foreign_key].alias("home"),
        F.collect_set(DESTINATION.foreign_key).alias("visited"),
    )
    passengers = materialize(passengers, "travellers")
    visits = passengers.select("home", F.explode("visited").alias("place"))
    visitor_counts = materialize(visits.groupBy("home", "place").count(), "visitors")

    home_rankings = visitor_counts.groupBy("home").agg(
        _collect_places_by_frequency().alias("favourites")
    )
    global_counts = visitor_counts.groupBy("place").agg(F.sum("count").alias("count"))
    global_ranking = global_counts.agg(_collect_places_by_frequency()).scalar()

    # The top k unvisited destinations are always within a ranking's first k + size(visited) items.
    slice_length = F.size("visited") + k
    candidates = F.concat(
        F.slice("favourites", 1, slice_length), F.slice(global_ranking, 1, slice_length)
    )
    top_k = F.slice(F.array_except(candidates, "visited"), 1, k)
    return (
        lookup_join(
            passengers, home_rankings, ["home"], "inner", row_id=PASSENGER.foreign_key
        )
        .select(
            PASSENGER.foreign_key,
            F.posexplode(top_k).alias("index", DESTINATION.foreign_key),
        )
        .selectExpr(
            PASSENGER.foreign_key, "index + 1 AS posicion", DESTINATION.foreign_key
        )
    )


def _collect_places_by_frequency() -> Column:
    return F.sort_array(F.collect_list(F.struct(-F.col("count"), "place")))["place"]
