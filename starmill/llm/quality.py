"""Document quality ranking from pairwise preferences, using a Bradley-Terry model.

A document's *strength* is linear in its text features, and the probability that one document is
preferred to another is the logistic function of their strength difference. Preferences determine
strengths only up to a constant, so the filtering threshold is a quantile of all strengths.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import (
    Columns,
    lists_to_matrix,
    map_slices,
    matrix_to_lists,
    index_in,
)
from starmill.llm.corpus import (
    get_consistent_labels,
    bounded_sample,
    checkpoint_and_cleanup,
    select_texts,
)
from starmill.llm.logistic import fit_logistic
from starmill.llm.text_features import FEATURES, text_features

# The score of a document whose strength is exactly at the threshold quantile.
PASS_THRESHOLD = 0.3

_L2_PENALTY = 0.01
_PAIRING_GROUP_SIZE = 64

# Strengths are binned at width 1/64 over [-256, 256] to bound the histogram collected to the driver.
_BINS_PER_UNIT, _STRONGEST = 64, 256

_CANDIDATE_SHARES = np.linspace(0, 1, 2001)


def preferences_from_labels(labels: DataFrame, num_rounds: int = 4) -> DataFrame:
    """Build preference pairs of a ``winner_id`` with ``label`` 1 and a ``loser_id`` with label 0.

    In each of ``num_rounds`` rounds, documents are hashed into small buckets and paired with about
    one document of the opposite label, so the number of pairs is linear in the number of labels.
    """
    labels = checkpoint_and_cleanup(get_consistent_labels(labels), "labels")
    num_buckets = F.lit(labels.count() // _PAIRING_GROUP_SIZE + 1)
    replicated_df = labels.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(num_rounds)))
    )
    pairing_hash = F.xxhash64("draw", "doc_id")

    def collect_doc_ids(label: int) -> Column:
        hashed_ids = F.collect_list(
            F.when(F.col("label") == label, F.struct(pairing_hash, "doc_id"))
        )
        return F.array_sort(hashed_ids).getField("doc_id")

    buckets_df = replicated_df.groupBy("draw", F.pmod(pairing_hash, num_buckets)).agg(
        collect_doc_ids(1).alias("good"), collect_doc_ids(0).alias("bad")
    )
    pair_index = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("good"), F.size("bad")))
    )
    return (
        buckets_df.filter("size(good) > 0 AND size(bad) > 0")
        .withColumn("n", pair_index)
        .selectExpr(
            "good[n % size(good)] AS winner_id", "bad[n % size(bad)] AS loser_id"
        )
    )


def score_quality(
    docs: DataFrame,
    preferences: DataFrame,
    drop_fraction: float | None = None,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1 and a ``kept`` flag for each row.

    The model is fitted on up to ``max_pairs`` of the ``preferences``, which have ``winner_id`` and
    ``loser_id``. The bottom ``drop_fraction`` of documents score below ``PASS_THRESHOLD`` and are
    not kept. It defaults to the fraction that best separates the winners from the losers.

    Documents tied at the quantile, to within 1/64, are all kept, so nothing is dropped if there are
    no usable preferences. Empty and long texts get no special handling, and duplicate rows get the
    same score.
    """
    features_df = map_slices(
        select_texts(docs), _featurize_batch, "doc_id long, features array<float>"
    )
    features_df = checkpoint_and_cleanup(features_df, "text-features")
    features, winner_idx, loser_idx = _sample_training_pairs(
        features_df, preferences, max_pairs
    )
    weights = fit_logistic(
        features[winner_idx] - features[loser_idx],
        np.ones(len(winner_idx)),
        _L2_PENALTY,
    )

    strength = sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    strengths_df = features_df.select("doc_id", strength.alias("strength"))
    if drop_fraction is None:
        thresholds = strength_quantiles(strengths_df, _CANDIDATE_SHARES)
        train_strengths = features @ weights
        threshold = _find_best_threshold(
            thresholds,
            train_strengths[np.unique(winner_idx)],
            train_strengths[np.unique(loser_idx)],
        )
    else:
        threshold = strength_quantiles(strengths_df, np.array([drop_fraction]))[0]

    log_odds = (
        F.col("strength")
        - float(threshold)
        + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    )
    scored_df = strengths_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("kept", F.col("score") >= PASS_THRESHOLD)


def strength_quantiles(strengths_df: DataFrame, fractions: np.ndarray) -> np.ndarray:
    """Return ``strength`` cutoffs with as many rows below as possible, up to each fraction."""
    clipped = F.greatest(F.lit(-_STRONGEST), F.least(F.lit(_STRONGEST), "strength"))
    histogram = strengths_df.groupBy(
        F.floor(clipped * _BINS_PER_UNIT).alias("bin")
    ).count()
    histogram = histogram.toArrow().sort_by("bin")
    if not histogram:
        return np.zeros(len(fractions))
    bins = histogram["bin"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    boundaries = (
        np.r_[bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1] + 2]
        / _BINS_PER_UNIT
    )
    return boundaries[
        np.searchsorted(
            cumulative_counts, fractions * cumulative_counts[-1], side="right"
        )
    ]


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    return {
        "doc_id": batch["doc_id"],
        "features": matrix_to_lists(text_features(batch["text"])),
    }


def _sample_training_pairs(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample pairs and return their documents' feature matrix and winner and loser row indices."""
    id_cols = ("winner_id", "loser_id")
    pairs_df = preferences.select(
        *(F.col(id_col).cast("bigint") for id_col in id_cols)
    ).dropna()
    pairs_df = checkpoint_and_cleanup(
        bounded_sample(pairs_df, max_pairs), "preferences"
    )
    doc_ids_df = pairs_df.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    doc_features = features_df.join(F.broadcast(doc_ids_df), "doc_id", "left_semi")
    doc_features = (
        doc_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    pairs_table = pairs_df.toArrow()
    winner_idx, loser_idx = (
        index_in(pairs_table[id_col], doc_features["doc_id"]) for id_col in id_cols
    )
    has_features = (winner_idx >= 0) & (loser_idx >= 0)
    return (
        lists_to_matrix(doc_features["features"], len(FEATURES)).astype(float),
        winner_idx[has_features],
        loser_idx[has_features],
    )


def _find_best_threshold(
    thresholds: np.ndarray, winner_strengths: np.ndarray, loser_strengths: np.ndarray
) -> float:
    """Return the middle threshold among those that misclassify the fewest winners and losers."""
    errors = np.searchsorted(np.sort(winner_strengths), thresholds) - np.searchsorted(
        np.sort(loser_strengths), thresholds
    )
    best_thresholds = thresholds[errors == errors.min()]
    return best_thresholds[len(best_thresholds) // 2]
