"""Test tree-merge exact deduplication against a reference that groups by the full text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries, sql
from starmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, usable
from tests.support import assert_matches_sql, rows

DATA = [
    *EDGE_CASE_ROWS,
    (4, "hot"),
    *((n, "hot" if n % 3 else f"text {n % 40}") for n in range(10, 300)),
]


def expected_duplicate_groups(select_id):
    groups = defaultdict(list)
    for doc_id, text in usable(DATA):
        groups[text].append(doc_id)
    return sorted(
        (n, select_id(ids), len(ids), n == select_id(ids))
        for ids in groups.values()
        for n in ids
    )


@pytest.mark.parametrize(
    "keep, best, steps", [("smallest", min, 1), ("largest", max, 3)]
)
def test_duplicate_groups_are_independent_of_tree_depth(
    spark, any_size, keep, best, steps
):
    result = find_exact_duplicates(
        create_documents_df(spark, DATA, partitions=13), keep, steps
    )
    assert rows(result.drop("digest")) == expected_duplicate_groups(best)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result = find_exact_duplicates(
        create_documents_df(spark, DATA), digest=lambda text: F.length(text) % 3
    )
    assert rows(result.drop("digest")) == expected_duplicate_groups(min)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = create_documents_df(spark, DATA)
    deduped = drop_exact_duplicates(docs, keep="largest")
    assert deduped.columns == docs.columns
    max_ids = {text: doc_id for doc_id, text in sorted(usable(DATA))}
    assert usable(rows(deduped.select("doc_id", "text"))) == sorted(
        zip(max_ids.values(), max_ids)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert rows(find_exact_duplicates(create_documents_df(spark, []))) == []


def test_stored_corpus_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, small_dir), sql.EXACT_DUPLICATE_GROUPS, small_dir
    )
