"""Tests for the DataFrame operators on small inputs, mostly against brute-force Python results."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starmill.operators import (
    cleaning,
    dedup,
    joins,
    keys,
    medians,
    profiling,
    ranking,
    sequences,
)
from starmill.operators.skew import MIN_HOT_ROWS_SETTING, build_hot_key_condition
from tests.support import LARGE_SCALE_SETTINGS, create_df, in_order, rows, settings


def generate_skewed_keys(count):
    """Generate skewed keys: about a third are a single hot key and a sixth are null."""
    rng = random.Random(4)
    return [rng.choice([7, 7, None, *rng.sample(range(100), 3)]) for _ in range(count)]


def test_require_values_splits_valid_and_rejected_rows(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (None, 2), (3, None)])
    valid_df, rejected_df = cleaning.require_values(df, ["a", "b"], "gap")
    assert rows(valid_df) == [(1, 1)]
    assert rows(rejected_df) == [(None, 2, "gap"), (3, None, "gap")]


def test_cleaning_preserves_rows_and_optionally_flags_them(spark):
    df = create_df(
        spark, "age string", [("-1",), ("0",), ("119.9",), ("120.5",), ("x",)]
    )
    flagged_rows = cleaning.null_outside_range(df, "age", 0, 120, mark=True).collect()
    assert flagged_rows == [
        (None, True),
        (0, False),
        (119, False),
        (None, True),
        (None, False),
    ]
    spans_df = create_df(spark, "start int, end int", [(2, 1), (2, 2), (None, 1)])
    assert rows(cleaning.null_if_before(spans_df, "end", "start")) == [
        (None, 1),
        (2, None),
        (2, 2),
    ]
    names_df = create_df(spark, "name string", [("",), (None,)])
    assert rows(cleaning.fill_defaults(names_df, {"name": "?"})) == [("",), ("?",)]


def test_conform_to_schema_selects_renames_and_casts(spark):
    df = create_df(spark, "old string, spare int, n int", [("7", 0, 1)])
    conformed_df = cleaning.conform_to_schema(
        df, {"n": "bigint", "new": "smallint"}, {"new": "old"}
    )
    assert (conformed_df.dtypes, rows(conformed_df)) == (
        [("n", "bigint"), ("new", "smallint")],
        [(1, 7)],
    )


def test_dedup_keeps_entire_first_row_per_key(spark):
    data = [(3, 1, "late"), (1, 1, None), (2, None, "a"), (4, None, "a"), (5, 2, "b")]
    df = create_df(spark, "seq int, key int, value string", data).repartition(3)
    first_rows = [(1, 1, None), (2, None, "a"), (5, 2, "b")]
    assert rows(dedup.dedup_first(df, ["key"], ["seq"])) == first_rows
    rows_with_counts = rows(dedup.dedup_first_with_count(df, ["key"], "seq"))
    assert rows_with_counts == [
        (*row, count) for row, count in zip(first_rows, [2, 2, 1])
    ]
    assert [(row[0], row[-1]) for row in rows(dedup.dedup_exact(df, "seq"))] == [
        (1, 1),
        (2, 2),
        (3, 1),
        (5, 1),
    ]
    assert rows(dedup.duplicate_report(df.drop("seq"), ["key"])) == [(5, 1, 1, 3)]


def test_only_keys_above_skew_threshold_are_hot(spark):
    df = create_df(spark, "key int", [(key,) for key in generate_skewed_keys(3000)])
    assert build_hot_key_condition(df, ["key"]) is None
    with settings(spark, {MIN_HOT_ROWS_SETTING: "100"}):
        assert rows(df.filter(build_hot_key_condition(df, ["key"])).distinct()) == [
            (None,),
            (7,),
        ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    left_df = create_df(
        spark, "id int, key int", list(enumerate(generate_skewed_keys(600)))
    )
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(k, str(k)) for k in (*range(1, 50), 7, None)],
    )
    assert rows(joins.lookup_join(left_df, lookup_df, ["key"], how)) == rows(
        left_df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    left_df = create_df(
        spark, "id int, key int", list(enumerate(generate_skewed_keys(3000)))
    )
    lookup_df = create_df(
        spark, "key int, name string", [(key, "x") for key in range(100)]
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = joins.lookup_join(left_df, lookup_df, ["key"], row_id="id")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id(), "name").collect()
        )
    assert max(partition_sizes.values()) < 3000 / 4


def test_canonical_name_falls_back_from_catalog_to_feed_to_code(spark):
    df = create_df(
        spark, "code string, name string", [("A", "x"), ("B", " o'b-AIR"), ("C", None)]
    )
    catalog_df = create_df(spark, "iata string, title string", [("A", "alfa JET")])
    result_df = joins.with_canonical_name(df, "code", "name", catalog_df)
    assert rows(result_df) == [("A", "alfa JET"), ("B", "O'B-Air"), ("C", "C")]


def test_union_by_name_fills_missing_columns_with_null(spark):
    dfs = [
        create_df(spark, "a int, b int", [(1, 2)]),
        create_df(spark, "c int, a int", [(3, 4)]),
    ]
    assert rows(joins.union_by_name(dfs)) == [(1, 2, None), (4, None, 3)]


def test_surrogate_keys_are_consecutive_in_sort_order(spark, any_size):
    values = random.Random(1).sample(range(10**6), 500)
    df = create_df(spark, "value int", [(value,) for value in values]).repartition(5)
    keyed_df, count = keys.assign_keys(df, "key", 2**40, ["value"])
    assert count == 500
    assert rows(keyed_df) == [
        (value, key) for key, value in enumerate(sorted(values), 2**40)
    ]


def test_each_series_is_numbered_independently(spark):
    df = create_df(spark, "name string", [("a",), ("b",), (None,)] * 20).repartition(4)
    numbered_df, counts = keys.assign_series_numbers(
        df, "key", F.col("name"), ["a", "b"]
    )
    expected = [(name, number) for name in "ab" for number in range(1, 21)]
    assert (rows(numbered_df), counts) == (
        [(None, None)] * 20 + expected,
        {"a": 20, "b": 20},
    )


def test_middle_values_match_python_low_and_high_medians(spark, any_size):
    rng = random.Random(8)
    groups = {
        name: [rng.randint(-bound, bound) for _ in range(size)]
        for name, size, bound in [
            ("a", 1, 9),
            ("b", 200, 3),
            ("c", 201, 2**62),
            (None, 50, 2**20),
        ]
    }
    groups["bucket edge"] = [-1, 0]
    data = [(name, value) for name, values in groups.items() for value in values]
    df = create_df(
        spark, "name string, value bigint", [*data, ("a", None), ("void", None)]
    )
    expected = [
        (n, statistics.median_low(v), statistics.median_high(v))
        for n, v in groups.items()
    ]
    assert rows(medians.middle_values(df, ["name"], "value")) == in_order(expected)


def test_weighted_mean_and_median(spark, any_size):
    df = create_df(
        spark,
        "name string, value int, n int",
        [(None, 1, 2), (None, 4, 1), (None, 10, 1)],
    )
    assert rows(medians.mean_and_median(df, ["name"], "value", "n")) == [
        (None, 4, 4.0, 2.5)
    ]


def test_imputes_group_median_with_global_fallback(spark, any_size):
    data = [
        ("a", "-0.01"),
        ("a", "-0.02"),
        ("a", None),
        ("b", None),
        (None, "9"),
        (None, None),
    ]
    df = create_df(
        spark, "name string, v decimal(10,2)", [(n, v and Decimal(v)) for n, v in data]
    )
    imputed_df = medians.impute_group_median(df, "v", "name").filter(
        "source != 'given'"
    )
    assert rows(imputed_df) == [
        (None, Decimal("9.00"), "group"),
        ("a", Decimal("-0.02"), "group"),
        ("b", Decimal("-0.01"), "global"),
    ]
    all_null_df = medians.impute_group_median(df.filter("name = 'b'"), "v", "name")
    assert rows(all_null_df) == [("b", None, "none")]


def test_collapse_runs_matches_sorted_groupby(spark, any_size):
    rng = random.Random(6)
    data = [
        (key or 0, n, rng.random() < 0.9)
        for n, key in enumerate(generate_skewed_keys(900))
    ]
    data += [(500, n, True) for n in range(400)]
    expected = []
    for key, key_rows in groupby(sorted(data), lambda row: row[0]):
        runs = [
            [row[1] for row in run] for _, run in groupby(key_rows, lambda row: row[2])
        ]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [None]]), start=1
        ):
            expected.append(
                (key, run_number, run[0], run[-1], next_run[0], len(run), sum(run))
            )

    df = create_df(spark, "key int, n int, state boolean", data).repartition(3)
    runs = sequences.collapse_runs(
        df, "key", ["n"], lambda a, b: a.state == b.state, ["n"]
    )
    assert rows(
        runs.select("key", "run", "first.n", "last.n", "following.n", "length", "n")
    ) == (expected)


def test_spans_merge_when_overlapping_or_within_max_gap(spark):
    def make_timestamp(minutes):
        return datetime(1969, 12, 31, 22) + timedelta(minutes=minutes)

    spans = [(0, 200), (40, 40), (150, 150), (230, 230), (261, 261), (261, 262)]
    schema = "key int, a timestamp_ntz, b timestamp_ntz, n bigint"
    df = create_df(
        spark,
        schema,
        [(1, make_timestamp(start), make_timestamp(end), 1) for start, end in spans],
    )
    merged_df = sequences.merge_spans(df, "key", "a", "b", 30, ["n"])
    assert rows(merged_df) == [
        (1, make_timestamp(0), make_timestamp(230), 4),
        (1, make_timestamp(261), make_timestamp(262), 2),
    ]


def test_top_k_breaks_ties_with_nulls_last(spark):
    df = create_df(
        spark,
        "name string, n int",
        [(None, 2), ("b", 2), ("B", 2), ("z", 3), ("a", None)],
    )
    assert [row.name for row in ranking.top_k(df, "n", ["name"], 4).collect()] == [
        *"zBb",
        None,
    ]


def test_sample_per_group_is_uniform_and_independent_of_partitioning(spark):
    df = create_df(spark, "file int, id int", [(n // 40, n) for n in range(8003)])
    sample = rows(ranking.sample_per_group(df, ["file"], "id", 10, seed=0))
    assert sample == rows(
        ranking.sample_per_group(df.repartition(7), ["file"], "id", 10, seed=0)
    )
    ids_by_file = defaultdict(set)
    for file, row_id in sample:
        ids_by_file[file].add(row_id)
    assert Counter(map(len, ids_by_file.values())) == {10: 200, 3: 1}
    assert statistics.mean(n % 40 < 20 for _, n in sample) == pytest.approx(
        0.5, abs=0.04
    )


def test_profiles_count_nulls_lengths_and_distinct_values(spark):
    df = create_df(spark, "a string, b string", [("ñ𝄞", None), ("", None), ("", None)])
    assert rows(profiling.profile(df)) == [("a", "string", 3, 0), ("b", "string", 3, 3)]
    assert rows(profiling.profile_text(df)) == [("a", 3, 0, 2, 2), ("b", 3, 3, None, 0)]


def test_crosstab_pivots_observed_values_and_fills_missing_with_zero(spark):
    df = create_df(
        spark, "city string, gender string", [("x", "F"), ("x", "F"), ("y", "n.a.")]
    )
    crosstab_df = profiling.crosstab(df, "city", "gender")
    assert (crosstab_df.columns, rows(crosstab_df)) == (
        ["city", "F", "n.a."],
        [("x", 2, 0), ("y", 0, 1)],
    )


def test_frequent_values_are_exactly_those_at_or_above_threshold(spark):
    values = [
        *map(str, range(881)),
        *["hot"] * 100,
        *["edge"] * 10,
        *["rare"] * 9,
        *[None] * 50,
    ]
    df = create_df(spark, "id string", [(value,) for value in values]).repartition(6)
    frequent_df = profiling.frequent_values(df, "id", one_in=100)
    assert rows(frequent_df) == [("edge", 10, 1000), ("hot", 100, 1000)]
