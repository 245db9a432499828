"""Brute-force checks of connected components, near-duplicate links, PageRank and shortest paths."""

import random
from datetime import date
from itertools import combinations, pairwise

import pytest

from starmill.operators import graphs
from starmill.operators.similarity import find_one_edit_links
from starmill.plans.customers import queries as customers
from starmill.plans.customers.matching import find_duplicate_clusters
from starmill.plans.customers.sql import CLEAN_CUSTOMERS
from starmill.plans.reports import queries as reports
from tests import brute_force
from tests.support import connect_duckdb, create_df, rows


def expected_clusters(customer_rows):
    """Compute duplicate clusters from (id, name, city, date) tuples by comparing every pair."""
    links = [
        (a[0], b[0])
        for a, b in combinations(customer_rows, 2)
        if a[2:] == b[2:] and a[1] and b[1]
        if brute_force.within_one_edit(a[1].lower(), b[1].lower())
    ]
    clusters = brute_force.connected_components(
        (row[0] for row in customer_rows), links
    )
    return sorted(
        (node, min(cluster), len(cluster)) for node, cluster in clusters.items()
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-200, 800), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], leaf) for leaf in nodes[151:250])]
    edges += [(rng.choice(nodes[250:]), rng.choice(nodes[250:])) for _ in range(80)]
    expected = [
        (n, min(c))
        for n, c in brute_force.connected_components(nodes, edges).items()
        if n != min(c)
    ]
    components_df = graphs.connected_components(
        create_df(spark, "src bigint, dst bigint", edges)
    )
    assert rows(components_df) == sorted(expected)


def test_one_edit_links_yield_same_components_as_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé𝄞", k=rng.randint(1, 7))) for _ in range(500)}
    records = [(n, n % 3, word) for n, word in enumerate([*sorted(words), "x" * 3000])]
    records.append((9000, records[-1][1], "x" * 1500 + "y" + "x" * 1500))
    df = create_df(spark, "id int, block int, word string", records)
    links = rows(find_one_edit_links(df, "id", "word", ["block"]))
    matching_pairs = {
        (b[0], a[0])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and brute_force.within_one_edit(a[2], b[2])
    }
    ids = [record[0] for record in records]
    assert set(links) <= matching_pairs
    assert brute_force.connected_components(
        ids, links
    ) == brute_force.connected_components(ids, matching_pairs)


def test_clusters_require_same_city_and_date_and_non_empty_name(spark, any_size):
    day = date(2024, 1, 1)
    other_day = date(2024, 1, 2)
    names = [
        "Ana Paz",
        "ANA PAZ",
        "Ana Páz",
        "Ana Pázz",
        "Anna Pas",
        None,
        None,
        "",
        "",
        "A",
    ]
    customer_rows = [
        (n, name, "Villa", day) for n, name in enumerate([*names, *["Luis"] * 30])
    ]
    customer_rows += [(90, "Ana Paz", "Otra", day), (91, "Ana Paz", "Villa", other_day)]
    schema = "id_cliente bigint, nombre string, ciudad string, fecha_registro date"
    assert rows(
        find_duplicate_clusters(create_df(spark, schema, customer_rows))
    ) == expected_clusters(customer_rows)


def test_customer_duplicate_clusters_match_brute_force(spark, awkward_dir):
    query = (
        f"SELECT id_cliente, nombre, ciudad, fecha_registro FROM ({CLEAN_CUSTOMERS})"
    )
    customer_rows = connect_duckdb(awkward_dir).execute(query).fetchall()
    clusters_df = customers.customer_duplicate_clusters(spark, awkward_dir)
    assert rows(clusters_df) == expected_clusters(customer_rows)


def test_pagerank_with_dangling_node_self_loop_and_disconnected_component(
    spark, any_size
):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("b", "b", 2), ("x", "y", 1)]
    df = create_df(spark, "src string, dst string, weight int", edges)
    scores_df = graphs.pagerank(df, damping=0.5, tolerance=1e-5)
    assert dict(rows(scores_df)) == pytest.approx(
        brute_force.pagerank(edges, 0.5), abs=1e-5
    )


def test_airport_importance_matches_converged_pagerank(spark, awkward_dir):
    edges = connect_duckdb(awkward_dir).execute("""
        SELECT o.codigo_iata, d.codigo_iata, 1 FROM fact_vuelos
        JOIN dim_aeropuerto o ON o.aeropuerto_key = aeropuerto_origen_key
        JOIN dim_aeropuerto d ON d.aeropuerto_key = aeropuerto_destino_key""")
    scores = dict(rows(reports.airport_importance(spark, awkward_dir)))
    assert scores == pytest.approx(brute_force.pagerank(edges.fetchall()), rel=1e-9)


def test_shortest_paths_minimize_cost_then_hop_count(spark, any_size):
    rng = random.Random(3)
    edges = [
        (rng.randrange(15), rng.randrange(15), rng.randrange(4)) for _ in range(35)
    ]
    df = create_df(spark, "src int, dst int, cost int", edges)
    assert rows(graphs.shortest_paths(df)) == brute_force.shortest_paths(edges)


def test_pagerank_of_empty_graph_is_empty(spark):
    assert (
        rows(graphs.pagerank(create_df(spark, "src int, dst int, weight int", [])))
        == []
    )
