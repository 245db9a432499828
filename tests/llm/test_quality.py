"""Tests for the Bradley-Terry quality ranker, including accuracy on held-out documents."""

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.logistic import fit_logistic, sigmoid
from starmill.llm.quality import preferences_from_labels, score_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    usable,
)
from tests.support import create_df, rows

PAIR_SCHEMA = "winner_id long, loser_id long"


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    winner_diffs = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(
        winner_diffs, np.ones(len(winner_diffs)), 0.01
    ) == pytest.approx(true_weights, abs=0.1)


def test_ranks_by_preferences_and_applies_quantile_threshold(spark):
    # Document n has n of its 100 words replaced by symbols.
    data = [(n, "### " * n + generate_text(n, 100 - n)) for n in range(100)]
    pairs = [(n, n + 20) for n in range(0, 80, 2)] + [(None, 1), (5, 999)]
    scored = rows(
        score_quality(
            create_documents_df(spark, data), create_df(spark, PAIR_SCHEMA, pairs), 0.25
        )
    )
    assert np.corrcoef(range(100), [row[1] for row in scored])[0, 1] < -0.95
    dropped_ids = [row[0] for row in scored if not row[3]]
    assert 23 <= len(dropped_ids) <= 25 and min(dropped_ids) > 65
    assert all(is_kept == (score >= 0.3) for _, _, score, is_kept in scored)


def test_labels_yield_bounded_number_of_positive_negative_pairs(spark):
    labels = [(n, int(n % 5 > 0)) for n in range(500)] + [
        (500, None),
        (None, 1),
        (7, 0),
        (8, 1),
    ]
    pairs = rows(
        preferences_from_labels(create_df(spark, "doc_id long, label int", labels))
    )
    assert all(winner % 5 and not loser % 5 for winner, loser in pairs)
    assert {doc_id for pair in pairs for doc_id in pair} == set(range(500)) - {7}
    assert len(pairs) <= 4 * 500


@pytest.mark.parametrize("pairs", [[], [(7, 2), (9, 3), (7, 7)]])
def test_scores_edge_case_rows(spark, pairs):
    scored = rows(
        score_quality(
            create_documents_df(spark, EDGE_CASE_ROWS),
            create_df(spark, PAIR_SCHEMA, pairs),
        )
    )
    assert [row[0] for row in scored] == sorted(
        doc_id for doc_id, _ in usable(EDGE_CASE_ROWS)
    )
    assert all(0 <= row[2] <= 1 for row in scored)
    by_id = {row[0]: row[1:] for row in scored}
    assert by_id[1] == by_id[2] and by_id[7] == by_id[-8]
    assert all(row[3] for row in scored) == (not pairs)


def test_empty_corpus_returns_no_rows(spark):
    assert (
        rows(
            score_quality(
                create_documents_df(spark, []), create_df(spark, PAIR_SCHEMA, [(1, 2)])
            )
        )
        == []
    )


def test_held_out_accuracy(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out = queries.pairwise_quality(spark, medium_dir).filter("held_out").collect()
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0
