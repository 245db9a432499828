"""Tests for the label model on simulated votes and the toxicity classifier on held-out documents."""

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.label_model import ABSTAIN, AGAINST, FOR, UNLABELLED, fit_label_model
from starmill.llm.lexicons import mine_lexicon
from starmill.llm.toxicity import score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    usable,
)
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id long, label int"


def test_label_model_recovers_accuracies_and_detects_correlated_labelling_functions():
    rng = np.random.default_rng(0)
    accuracies = [0.9, 0.85, 0.85, 0.8, 0.6]
    y_true = rng.random(30_000) < 0.3
    is_correct = rng.random((len(y_true), 5)) < accuracies
    votes = np.where(is_correct == y_true[:, None], FOR, AGAINST)
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN
    votes = votes[:, [0, 1, 2, 3, 4, 4, 4, 4]]
    labels = np.where(np.arange(len(y_true)) < 1_000, y_true, UNLABELLED)

    model = fit_label_model(votes, np.ones(len(votes)), labels)
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[4, 5] > 50 * model.correlations[0, 1]
    majority_vote = (votes == FOR).sum(axis=1) > (votes == AGAINST).sum(axis=1)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > 0.93
        > np.mean(majority_vote == y_true)
    )


def test_lexicons_and_patterns_detect_toxicity_without_labels(spark):
    # The toxic text is synthetic test data.
    clean = [(n, generate_text(n, 80)) for n in range(100, 300)] + [
        (300, generate_text(1, 3_000) + " idiot")
    ]
    insults = [(n, f"IDIOT, {generate_text(n, 80)} «moron»!") for n in range(400, 420)]
    threats = [(n, f"{generate_text(n, 80)} I will hurt you.") for n in range(420, 440)]
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, *clean, *insults, *threats])
    scores = rows(score_toxicity(docs, create_df(spark, LABEL_SCHEMA, [])).scores)
    assert len(scores) == len(usable(EDGE_CASE_ROWS)) + 241
    assert [doc_id for doc_id, _, toxic in scores if toxic] == list(range(400, 440))


def test_flags_unseen_words_sharing_a_mined_stem(spark):
    # "zorg..." is a placeholder for toxic terms that are not in any lexicon.
    data = [
        (n, generate_text(n, 80) + f" zorg{n}a zorg{n}b" * (n % 8 == 0))
        for n in range(100, 500)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(100, 300)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, *data])
    scores = rows(
        score_toxicity(docs, create_df(spark, LABEL_SCHEMA, 2 * labels)).scores
    )
    assert [doc_id for doc_id, _, toxic in scores if toxic] == list(range(104, 500, 8))
    assert all(0 <= score <= 1 for _, score, _ in scores)


@pytest.mark.parametrize("abuse, labelled", [("idiot moron", 0), ("zorga zorgb", 200)])
def test_flags_single_toxic_passage_anywhere_in_long_document(spark, abuse, labelled):
    # The toxic text is synthetic test data.
    data = [(n, generate_text(n, 80) + f" {abuse}" * (n % 8 == 0)) for n in range(200)]
    labels = [(n, int(n % 8 == 0)) for n in range(labelled)]
    passage = " ".join(f"{abuse} {generate_text(n, 6)}" for n in range(15))
    for doc_id, offset in ((1000, 0), (1001, 9_850), (1002, 20_000)):
        data.append(
            (
                doc_id,
                f"{generate_text(1, offset)} {passage} {generate_text(2, 20_000 - offset)}",
            )
        )
    data.append(
        (1003, " ".join(f"{abuse} {generate_text(n, 1_400)}" for n in range(15)))
    )
    scores = score_toxicity(
        create_documents_df(spark, data), create_df(spark, LABEL_SCHEMA, labels)
    ).scores
    flagged = [doc_id for doc_id, _, toxic in rows(scores) if toxic]
    assert flagged == [*range(0, 200, 8), 1000, 1001, 1002]


def test_mining_counts_overlapping_documents_separately_and_near_duplicates_once(
    spark, any_size
):
    # "zorg" and "blarg" are placeholders for toxic terms.
    clean = [(n, 0, generate_text(n, 80)) for n in range(400)]
    overlapping = [
        (n, 1, f"{generate_text(n // 5, 70)} zorg {generate_text(n, 50)}")
        for n in range(4000, 4100)
    ]
    near_duplicates = [
        (n, 1, f"blarg {generate_text(500, 1_000)} v{n // 2}") for n in range(500, 520)
    ]
    labelled = create_df(
        spark, f"{LABEL_SCHEMA}, text string", [*clean, *overlapping, *near_duplicates]
    )
    lexicon = mine_lexicon(labelled, max_terms=50_000)
    term_counts = dict(
        zip(lexicon.terms.to_pylist(), lexicon.evidence / lexicon.gains[1])
    )
    assert (term_counts["zorg "], term_counts["blarg "]) == pytest.approx((100, 1))


@pytest.mark.parametrize("data", [[], [(1, None), (2, "")]])
def test_flags_nothing_in_corpus_without_words(spark, data):
    scores = score_toxicity(
        create_documents_df(spark, data), create_df(spark, LABEL_SCHEMA, [(1, 0)])
    ).scores
    assert rows(scores.select("doc_id", "toxic")) == [
        (doc_id, False) for doc_id, _ in data
    ]


def test_scores_depend_only_on_text_and_are_accurate_on_held_out_documents(
    spark, medium_dir
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored = queries.weak_toxicity(spark, medium_dir).collect()
    text_by_id = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    assert len({(text_by_id[row.doc_id], row.score) for row in scored}) == len(
        set(text_by_id.values())
    )
    held_out = [row for row in scored if row.held_out]
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        predictions = [
            row.predicted for row in held_out if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
