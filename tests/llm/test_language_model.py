"""Test lattice likelihoods against a brute-force enumeration of all segmentations."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from starmill.llm.language_model import score_likelihood
from starmill.llm.lattice import END, UNKNOWN, Lattice, PieceModel, load_pieces
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    usable,
)
from tests.support import in_order, rows

TOY_MODEL = PieceModel.from_scores(
    {
        " ": -3.0,
        "a": -1.0,
        "b": -1.5,
        " a": -2.0,
        "ab": -1.2,
        "ba": -2.5,
        "aba": -3.0,
        "xy": -4.0,
    }
)
WORDS = ["a", "abab", "bbb", "ababababa", "xy", "axyb", "漢a", "yx"]


def enumerate_segmentations(text):
    """Yield every segmentation of ``text`` as its piece IDs and probability."""
    if not text:
        yield [], 1.0
        return
    prefixes = [
        (n, len(piece), 1)
        for n, piece in enumerate(TOY_MODEL.pieces)
        if text.startswith(piece)
    ]
    if text[0] not in TOY_MODEL.pieces:
        prefixes.append((UNKNOWN, 1, 1 / 0x110000))
    for piece_id, length, emission_prob in prefixes:
        for suffix_ids, suffix_prob in enumerate_segmentations(text[length:]):
            yield [piece_id, *suffix_ids], math.exp(
                TOY_MODEL.scores[piece_id]
            ) * emission_prob * suffix_prob


def tokenize_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    ]


def compute_baseline_scores(data, is_held_out):
    counts = Counter(
        w
        for n, text in data
        if not is_held_out(n)
        for w in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in data:
        frequencies = [counts[word] for word in [*tokenize_words(text), None]]
        score = sum(math.log10((count + 1) / smoothed_total) for count in frequencies)
        yield doc_id, is_held_out(doc_id), len(frequencies), sum(
            map(bool, frequencies)
        ), counts.total(), score


def assert_matches_baseline(result, data, is_held_out):
    expected = in_order(compute_baseline_scores(data, is_held_out))
    assert [row[:5] for row in result] == [row[:5] for row in expected]
    assert [row[5] for row in result] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(prob for _, prob in enumerate_segmentations(f" {w}")))
        for w in WORDS
    ]
    assert Lattice(TOY_MODEL, pa.array(WORDS)).log_likelihoods() == pytest.approx(
        expected
    )


def test_expected_counts_weight_segmentations_by_posterior():
    expected = np.zeros(len(TOY_MODEL.scores))
    for weight, word in enumerate(WORDS, start=1):
        segmentations = list(enumerate_segmentations(f" {word}"))
        for piece_ids, prob in segmentations:
            np.add.at(
                expected, piece_ids, weight * prob / sum(p for _, p in segmentations)
            )
    counts = Lattice(TOY_MODEL, pa.array(WORDS)).expected_counts(
        np.arange(1, len(WORDS) + 1)
    )
    assert counts == pytest.approx(expected)


@pytest.mark.parametrize("frequent_bytes", [0, 2_000, 1 << 24])
def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, frequent_bytes
):
    model = load_pieces(queries.tokenizer_path(queries.PIECES_FILE))
    data = [*EDGE_CASE_ROWS, *((n, generate_text(n, 60)) for n in range(20, 40))]
    held_out = F.col("doc_id") % 3 == 0
    result = rows(
        score_likelihood(
            create_documents_df(spark, data), model, held_out, 0, frequent_bytes
        )
    )
    assert_matches_baseline(result, usable(data), lambda doc_id: doc_id % 3 == 0)
    for row, (_, text) in zip(result, in_order(usable(data))):
        words = tokenize_words(text)
        log_likelihood = (
            Lattice(model, pa.array(words)).log_likelihoods().sum() if words else 0
        )
        assert row[6] == pytest.approx(
            (log_likelihood + model.scores[END]) / math.log(10)
        )


def test_adaptation_improves_likelihood_without_leaking_held_out_data(spark):
    def compute_scores(last_text, steps):
        docs = create_documents_df(
            spark, [(1, "bbb bb b bbbb " * 9), (2, "bb bbb"), (3, last_text)]
        )
        return [
            row[6]
            for row in rows(
                score_likelihood(docs, TOY_MODEL, F.col("doc_id") > 1, steps)
            )
        ]

    adapted_scores = compute_scores("aaa", 2)
    assert adapted_scores[1] > compute_scores("aaa", 0)[1]
    assert adapted_scores[:2] == pytest.approx(compute_scores("bb xy xy", 2)[:2])


def test_handles_empty_corpus_and_empty_training_set(spark):
    assert rows(score_likelihood(create_documents_df(spark, []), TOY_MODEL)) == []
    [row] = rows(
        score_likelihood(
            create_documents_df(spark, [(1, "ab")]), TOY_MODEL, F.lit(True)
        )
    )
    assert row[:6] == (1, True, 2, 0, 0, 0.0) and row[6] < 0


def test_stored_corpus_matches_baseline(spark, tiny_dir):
    result = rows(queries.lattice_likelihood(spark, tiny_dir))
    data = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    assert_matches_baseline(
        result, data, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert all(-math.inf < row[6] < 0 for row in result)
