"""Tests for line deduplication: the deletion-neighbourhood join against a brute-force reference."""

import os
import random

import pytest

from starmill.llm import queries
from starmill.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    usable,
)
from tests.support import rows


def within_edit_distance(left, right, edits):
    if left == right or edits == 0 or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        within_edit_distance(left[prefix_len + a :], right[prefix_len + b :], edits - 1)
        for a, b in offsets
    )


def brute_force_line_dedup(data, edits):
    seen, results = set(), {}
    for doc_id, text in sorted(set(data)):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            if line.encode().strip():
                removed += [line_no] * any(
                    within_edit_distance(line, other, edits) for other in seen
                )
                seen.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), removed)
    return sorted(results[doc_id] for doc_id, _ in data)


def apply_random_edits(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "👩"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def build_corpus(lengths):
    rng = random.Random(0)
    base_lines = [
        generate_text(n, length)[:length] for n, length in enumerate(lengths)
    ] + ["a" * lengths[-1]]
    texts = (
        "\n".join(
            apply_random_edits(line, rng) for line in rng.choices(base_lines, k=8)
        )
        for _ in range(80)
    )
    return list(enumerate(texts, start=20))


def test_removes_lines_within_one_edit_at_any_position_and_length(spark, any_size):
    long_line = generate_text(9, 30_000)
    data = [
        *EDGE_CASE_ROWS,
        (10, f"{long_line[:70_001]}{long_line[70_002:]}\n\n{long_line[::-1]}\n"),
    ]
    data += build_corpus(
        [1, 2, 15, 16, 17, 31, 32, 33, 63, 64, 65, 300, 1023, 1024, 1025, 9000, 96]
    )
    assert rows(
        dedup_lines(create_documents_df(spark, data))
    ) == brute_force_line_dedup(usable(data), 1)


@pytest.mark.parametrize("edits", [0, 2])
def test_custom_edit_distance_matches_brute_force(spark, edits):
    data = build_corpus([2, 3, 5, 8, 13, 21, 6])
    assert rows(
        dedup_lines(create_documents_df(spark, data), edits)
    ) == brute_force_line_dedup(data, edits)


def test_shared_deletion_variant_alone_is_not_a_duplicate(spark):
    data = [(1, "swap ab here"), (2, "swap ba here"), (3, "swap bb here")]
    assert [row[3] for row in rows(dedup_lines(create_documents_df(spark, data)))] == [
        [],
        [],
        [0],
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert rows(dedup_lines(create_documents_df(spark, []))) == []


def test_line_dedup_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_line_dedup(
        read_table_rows(tiny_dir, "documents", "doc_id", "text"), 1
    )
    assert rows(queries.line_dedup(spark, tiny_dir)) == expected
