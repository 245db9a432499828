"""Entity resolution for repeat sign-ups, which deduplication by ID cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.graphs import connected_components
from starmill.operators.joins import lookup_join
from starmill.operators.similarity import find_one_edit_links
from starmill.scratch import materialize

_BLOCKING_KEYS = ["ciudad", "fecha_registro"]


def find_duplicate_clusters(customers_df: DataFrame) -> DataFrame:
    """Return each customer's ``cluster_id`` (the lowest ID in its cluster) and ``cluster_size``.

    Customers match if they share a city and sign-up date and their lower-cased names are within
    edit distance 1. Clusters are the connected components of those matches. Null or empty names
    never match. Identical names are grouped before fuzzy matching.
    """
    match_cols = [*_BLOCKING_KEYS, "name"]
    normalized_name = F.nullif(match_key(F.col("nombre")), F.lit("")).alias("name")
    normalized_df = materialize(
        customers_df.select("id_cliente", *_BLOCKING_KEYS, normalized_name), "people"
    )

    grouped = normalized_df.filter(F.isnotnull("name")).groupBy(*match_cols)
    nodes_df = grouped.agg(
        F.min("id_cliente").alias("node"), F.count("*").alias("customers")
    )
    nodes_df = materialize(nodes_df, "spellings")

    components_df = connected_components(
        find_one_edit_links(nodes_df, "node", "name", _BLOCKING_KEYS)
    )
    clustered_df = nodes_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes_df = (
        clustered_df.groupBy("root")
        .agg(F.sum("customers").alias("size"))
        .filter("size > 1")
    )
    duplicates_df = lookup_join(
        clustered_df,
        materialize(cluster_sizes_df, "sizes"),
        ["root"],
        "inner",
        row_id="node",
    )
    duplicates_df = materialize(
        duplicates_df.select(*match_cols, "root", "size"), "clusters"
    )
    return lookup_join(
        normalized_df, duplicates_df, match_cols, row_id="id_cliente"
    ).select(
        "id_cliente",
        F.coalesce("root", "id_cliente").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
