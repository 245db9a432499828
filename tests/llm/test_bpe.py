"""Test tree-concatenated BPE encodings against the tokenizers library and for exact round trips."""

import hashlib
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmill.llm import queries
from starmill.llm.bpe import decode_ids, encode_documents, load_byte_bpe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_table_rows,
    usable,
)
from tests.support import create_df, in_order, rows

FRAGMENTS = [
    *(
        "'",
        "s",
        "'ll",
        "'re",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        " ",
        "a",
        "the",
        "ing",
        "0",
        "19",
    ),
    *("=", ".", "é", "漢", "👩‍👩‍👧", "<|endoftext|>", "<|endof", "text|>"),
]


@pytest.fixture(scope="module")
def bpe():
    return load_byte_bpe(queries.tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_concatenation_matches_reference_for_any_chunk_boundaries(bpe, expected_ids):
    rng = random.Random(0)
    for _ in range(300):
        runs = (
            rng.choice(FRAGMENTS) * rng.choice([1, 1, 1, 2, 3, 90]) for _ in range(150)
        )
        text = "".join(runs)
        boundaries = [
            0,
            *sorted(rng.sample(range(1, len(text)), rng.randint(1, 12))),
            len(text),
        ]
        chunks = [bpe.encode(text[start:end]) for start, end in pairwise(boundaries)]
        assert bpe.concatenate(chunks).tolist() == expected_ids(text)


@pytest.mark.parametrize("unit", ["a", "ab", "=", "0", " ", "\n", "漢"])
def test_window_expands_when_chunk_boundary_misaligns_repeated_text(
    bpe, expected_ids, unit
):
    text = unit * 9_001 + "x"
    chunks = [bpe.encode(text[:4_001]), bpe.encode(text[4_001:])]
    assert bpe.concatenate(chunks).tolist() == expected_ids(text)


def test_encodes_very_long_whitespace_run(bpe):
    assert bpe.encode(" " * 2_000_000 + "x").tolist() == [220] * 1_999_999 + [2124]


@pytest.mark.parametrize("leaf_size", [50, 16_384])
def test_edge_case_rows_round_trip(spark, bpe, expected_ids, leaf_size):
    data = [*EDGE_CASE_ROWS, (7, "another text under a used id " * 9)]
    encoded = encode_documents(
        create_documents_df(spark, data), bpe, leaf_size, round_trip=True
    )
    assert rows(encoded) == in_order(
        (doc_id, expected_ids(text), text) for doc_id, text in usable(data)
    )


def test_empty_corpus_returns_no_rows(spark, bpe):
    assert rows(encode_documents(create_documents_df(spark, []), bpe)) == []


def test_decode_handles_nulls_and_truncated_utf8(spark, bpe, expected_ids):
    data = [(1, None), (2, []), (3, expected_ids("hi 漢")), (4, expected_ids("漢")[:1])]
    encoded = create_df(spark, "n int, ids array<int>", data)
    decoded = encoded.select("n", decode_ids(F.col("ids"), bpe))
    assert rows(decoded) == [(1, ""), (2, ""), (3, "hi 漢"), (4, "�")]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(queries.tokenizer_path("word_bpe_49k.json"))


def test_stored_corpus_matches_reference_tokenizer(spark, small_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        hash_inputs = ",".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = sorted(
        build_expected_row(*row)
        for row in read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.bpe_round_trip(spark, small_dir)) == expected
