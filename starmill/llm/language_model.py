"""Score documents by their likelihood under a subword unigram language model.

The probability of a text is summed over all segmentations rather than taken from the best one.
Pieces never span words, so it is the product of the word probabilities and the end token
probability, and the lattice of each distinct word in the corpus is evaluated only once.

Frequent words are shipped with the tasks for a map-side lookup, and only rare words go through a
shuffle join. This keeps most tokens, and all hot keys, out of the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    index_in,
    split_words,
)
from starmill.llm.corpus import checkpoint_and_cleanup, select_texts
from starmill.llm.lattice import END, Lattice, PieceModel

# A lattice needs a few hundred bytes of memory per byte of input words.
_LATTICE_BYTES = 1 << 18

# Per-token metrics that are summed for each document.
_METRICS = ("known", "log_count", "log_likelihood")
_METRICS_DDL = ", ".join(f"{name} double" for name in _METRICS)


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column | None = None,
    em_steps: int = 2,
    frequent_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the log10 probability of each row's text as ``score``, plus a word-level baseline.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Rows
    where ``held_out`` is not true form the training set. The vocabulary is fixed; its scores are
    fitted to the training set with ``em_steps`` (possibly zero) expectation maximisation steps.

    ``base_score`` is the log10 probability under add-one smoothed training token counts.
    ``train_tokens`` is the number of training tokens, and ``n_known`` is how many of a text's
    ``n_tokens`` occur in training. Up to ``frequent_bytes`` of the word table is sent to each task.

    An empty text consists of only the end token, and word length is unlimited. Duplicate rows are
    counted and scored separately.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = select_texts(docs, is_held_out.alias("held_out"))
    partial_counts = map_slices(
        texts, _count_words, "word string, uses long, trained long"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "trained"))
    vocabulary = checkpoint_and_cleanup(
        partial_counts.groupBy("word").agg(*sum_exprs), "vocabulary"
    )
    train_vocab = vocabulary.filter("trained > 0")
    num_train_words, vocab_size = train_vocab.agg(
        F.zeroifnull(F.sum("trained")), F.count("*")
    ).first()
    num_train_docs = texts.filter("NOT held_out").count()

    fitted_model = model
    for _ in range(em_steps):
        fitted_model = model.updated(
            _expected_counts(fitted_model, train_vocab, num_train_docs)
        )

    schema = f"word string, uses long, {_METRICS_DDL}"
    word_scores = map_slices(
        vocabulary, partial(_score_words, fitted_model), schema, "word", _LATTICE_BYTES
    )
    doc_totals = _sum_metrics_by_document(
        texts, checkpoint_and_cleanup(word_scores, "word-scores"), frequent_bytes
    )

    denominator = (
        num_train_words + num_train_docs + vocab_size + (num_train_docs > 0) + 1
    )
    base_score = (
        F.col("log_count")
        + math.log10(num_train_docs + 1)
        - F.col("n_tokens") * math.log10(denominator)
    )
    return doc_totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known").cast("bigint") + int(num_train_docs > 0)).alias("n_known"),
        F.lit(num_train_words + num_train_docs).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (
            F.col("log_likelihood") + float(fitted_model.scores[END]) / math.log(10)
        ).alias("score"),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    train_codes = words.codes[~np.asarray(batch["held_out"])[words.rows]]
    return {
        "word": words.spellings,
        "uses": np.bincount(words.codes),
        "trained": np.bincount(train_codes, minlength=len(words.spellings)),
    }


def _expected_counts(
    model: PieceModel, train_vocab: DataFrame, num_train_docs: int
) -> np.ndarray:
    """Compute each piece's expected count in the training set. Collects one row per piece."""

    def compute_batch_counts(batch: pa.RecordBatch) -> Columns:
        piece_counts = Lattice(model, batch["word"]).expected_counts(
            batch["trained"].to_numpy()
        )
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    word_counts = train_vocab.select("word", "trained")
    partial_counts = map_slices(
        word_counts,
        compute_batch_counts,
        "piece long, uses double",
        "word",
        _LATTICE_BYTES,
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(model.scores))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    counts[END] = num_train_docs
    return counts


def _score_words(model: PieceModel, batch: pa.RecordBatch) -> Columns:
    train_counts = batch["trained"].to_numpy()
    return {
        "word": batch["word"],
        "uses": batch["uses"],
        "known": (train_counts > 0).astype(float),
        "log_count": np.log10(train_counts + 1),
        "log_likelihood": Lattice(model, batch["word"]).log_likelihoods()
        / math.log(10),
    }


def _sum_metrics_by_document(
    texts: DataFrame, word_scores: DataFrame, frequent_bytes: int
) -> DataFrame:
    """Return each row's ``n_tokens`` and the ``word_scores`` metrics summed over its words."""
    frequent = _collect_frequent_words(word_scores, frequent_bytes)
    schema = f"doc_id long, held_out boolean, n_tokens long, {_METRICS_DDL}, rare array<string>"
    partial_sums = map_slices(
        texts, partial(_sum_frequent_word_metrics, frequent), schema
    )
    partial_sums = checkpoint_and_cleanup(
        partial_sums.withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )

    rare_words = partial_sums.select("row", F.explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _METRICS)
    )
    total_exprs = {
        name: F.col(name) + F.zeroifnull(f"rare_{name}") for name in _METRICS
    }
    return (
        partial_sums.drop("rare")
        .join(rare_sums, "row", "left")
        .withColumns(total_exprs)
    )


def _collect_frequent_words(word_scores: DataFrame, budget_bytes: int) -> pa.Table:
    """Collect as many of the most frequent words, with their metrics, as fit the byte budget."""
    tier = F.floor(4 * F.log2("uses"))
    tier_sizes = word_scores.groupBy(tier).agg(
        F.sum(F.octet_length("word") + 4 + 8 * len(_METRICS))
    )
    selected_tiers = list(
        _select_tiers_within_budget(
            sorted(tier_sizes.collect(), reverse=True), budget_bytes
        )
    )
    return (
        word_scores.filter(tier.isin(selected_tiers))
        .select("word", *_METRICS)
        .toArrow()
        .combine_chunks()
    )


def _select_tiers_within_budget(
    tier_sizes: list[tuple[int, int]], budget_bytes: int
) -> Iterator[int]:
    for tier, size in tier_sizes:
        if size <= budget_bytes:
            budget_bytes -= size
            yield tier


def _sum_frequent_word_metrics(frequent: pa.Table, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    frequent_indices = index_in(words.spellings, frequent["word"])
    is_rare = (frequent_indices < 0)[words.codes]
    rare_per_text = np.bincount(words.rows[is_rare], minlength=len(batch))
    return {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "n_tokens": words.per_text + 1,
        **{
            name: words.total(np.append(frequent[name], 0)[frequent_indices])
            for name in _METRICS
        },
        "rare": to_list_array(
            words.spellings.take(words.codes[is_rare]), rare_per_text
        ),
    }
