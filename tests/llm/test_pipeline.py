"""Tests for the corpus pipeline on synthetic documents and edge-case rows."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from starmill.llm.corpus import DOCUMENT_COLUMNS
from starmill.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_stages_drop_expected_documents_and_keep_clean_ones(spark, tmp_path):
    clean = [(n, generate_text(n, 120)) for n in range(100, 400)]
    # The toxic text is synthetic test data.
    toxic = [(n, f"idiot {generate_text(n, 60)} moron") for n in range(400, 430)]
    duplicates = [
        (500, generate_text(100, 120)),
        (501, generate_text(101, 120) + " more"),
    ]
    labels = [(n, 1, int(n >= 400)) for n in range(100, 430, 2)]
    create_df(spark, LABEL_SCHEMA, labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, *clean, *toxic, *duplicates])
    docs = docs.selectExpr(
        "*", "if(doc_id > 150, 'hot', if(doc_id > 5, 'cold', NULL)) AS source"
    )

    columns, dropped = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        ids_before = Counter(row.doc_id for row in docs.select("doc_id").collect())
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        dropped[name] = set(
            ids_before - Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert dropped["toxicity"] == {None, *range(400, 430)}
    assert dropped["exact_dedup"] == {1, 7, -8, 100}
    assert dropped["jaccard_join"] == {5, 501}
    # With sources of 63, 14 and 1 blocks, "hot" (251 documents) gets a quota of 49 blocks.
    assert (
        len(dropped["source_mixing"]) == 251 - 4 * 49
        and min(dropped["source_mixing"]) > 150
    )
    assert dropped["bpe_encoding"] == set()

    # The "hot" source stays close to its share in every prefix of the training order.
    training_order = rows(docs.selectExpr("position", "doc_id > 150"))
    assert [position for position, _ in training_order] == list(
        range(len(training_order))
    )
    hot_counts = list(accumulate(is_hot for _, is_hot in training_order))
    assert all(
        abs(count - hot_counts[-1] * (n + 1) / len(hot_counts)) < 8
        for n, count in enumerate(hot_counts)
    )


def test_position_is_null_for_unmaterialized_documents(spark):
    encoded = corpus_pipeline.encode(
        spark, create_documents_df(spark, [(1, "a"), (2, None)]), ""
    )
    assert rows(encoded.select("doc_id", "position", "ids")) == [
        (1, None, [64]),
        (2, None, []),
    ]


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    create_df(spark, DOCUMENT_COLUMNS, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "encoded")])
    encoded = spark.read.parquet(str(tmp_path / "encoded"))
    assert encoded.columns == [
        "doc_id",
        "position",
        "ids",
        "n_tokens",
        "decoded_sha256",
    ]
    assert encoded.isEmpty()


def test_fails_fast_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path / "absent"), str(tmp_path)])
