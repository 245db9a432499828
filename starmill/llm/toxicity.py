"""Toxicity scoring with weak supervision.

Lexicon and regex voters (labelling functions) vote on every document. A generative label model
estimates their accuracies and correlations from the votes on the whole corpus. Its posteriors are
the soft labels for a linear classifier, which also uses terms with too little evidence for a voter.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import (
    Columns,
    to_list_array,
    lists_to_matrix,
    map_slices,
    matrix_to_lists,
)
from starmill.llm.corpus import (
    get_consistent_labels,
    bounded_sample,
    checkpoint_and_cleanup,
    select_texts,
)
from starmill.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from starmill.llm.lexicons import mine_lexicon
from starmill.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from starmill.llm.voters import PATTERNS, WORD_LISTS, VoterEnsemble

THRESHOLD = 0.5

# Per-term features are much sparser than lexicon-level features, so they are regularized more.
_SUMMARY_PENALTY, _TERM_PENALTY = 0.1, 1.0

_FEATURIZED_SCHEMA = (
    "doc_id long, label int, is_scored boolean, teaches boolean,"
    " votes array<tinyint>, columns array<int>, values array<float>"
)


@dataclass(frozen=True)
class ToxicityResult:
    """Per-document ``scores``, the names of the ``voters`` and the fitted ``label_model``."""

    scores: DataFrame
    voters: list[str]
    label_model: LabelModel


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    max_labelled: int = 50_000,
    max_terms: int = 50_000,
    max_training: int = 50_000,
) -> ToxicityResult:
    """Compute a ``score`` from 0 to 1 for each row and flag it as ``toxic`` at 0.5 or above.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1, and may be empty. Up to ``max_labelled`` of
    its documents are used to mine up to ``max_terms`` terms and to anchor the label model. The
    classifier is trained on up to ``max_training`` documents, labelled or not. These limits bound
    all collected and broadcast data, except for one row per distinct vote pattern.

    Texts are not truncated. Hits are normalized by word count, so an isolated hit does not flag a
    long text. If hits make up at least 2% of any 300-word window, that window's density is used, so
    a long text does not dilute a toxic passage. An empty text scores the same as any text without
    hits, and identical texts get identical scores.
    """
    texts_df = select_texts(docs)
    labelled_df = checkpoint_and_cleanup(
        bounded_sample(get_consistent_labels(labels), max_labelled), "labelled"
    )
    lexicon = mine_lexicon(texts_df.join(F.broadcast(labelled_df), "doc_id"), max_terms)
    ensemble = VoterEnsemble(word_lists, lexicon, patterns)
    featurize = partial(_vote_and_featurize, ensemble, labelled_df.toArrow())
    features_df = checkpoint_and_cleanup(
        map_slices(texts_df, featurize, _FEATURIZED_SCHEMA), "votes"
    )

    training_df = features_df.filter("teaches")
    vote_counts = training_df.groupBy("votes", "label").count().toArrow()
    votes = lists_to_matrix(vote_counts["votes"], len(ensemble.names))
    label_model = fit_label_model(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )

    training_sample = bounded_sample(training_df, max_training).toArrow()
    posteriors = label_model.posterior(
        lists_to_matrix(training_sample["votes"], len(ensemble.names))
    )
    known_labels = training_sample["label"].to_numpy()
    feature_counts = [ensemble.summary_features, len(lexicon.terms)]
    weights = fit_logistic(
        _build_feature_matrix(
            training_sample["columns"], training_sample["values"], sum(feature_counts)
        ),
        np.where(known_labels == UNLABELLED, posteriors, known_labels),
        np.repeat([_SUMMARY_PENALTY, _TERM_PENALTY], feature_counts),
    )

    @F.arrow_udf("double")
    def predict_proba(columns: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_build_feature_matrix(columns, values, len(weights)) @ weights)
        )

    score = F.round(predict_proba("columns", "values"), 6).alias("score")
    scores_df = features_df.filter("is_scored").select("doc_id", score)
    predictions_df = scores_df.withColumn("toxic", F.col("score") >= THRESHOLD)
    return ToxicityResult(predictions_df, ensemble.names, label_model)


def _vote_and_featurize(
    panel: VoterEnsemble, sample: pa.Table, batch: pa.RecordBatch
) -> Columns:
    """Compute the votes and features used to score each text.

    Texts used for lexicon mining get a second, leave-one-out row for training.
    """
    sample_indices = pc.index_in(batch["doc_id"], value_set=sample["doc_id"])
    known_labels = sample["label"].take(sample_indices).fill_null(UNLABELLED).to_numpy()
    row_indices = np.r_[
        np.arange(len(batch)), np.flatnonzero(known_labels != UNLABELLED)
    ]
    is_scored = np.arange(len(row_indices)) < len(batch)
    labels = np.where(is_scored, UNLABELLED, known_labels[row_indices])
    votes, features = panel.examine(batch["text"].take(row_indices), labels)
    order = np.argsort(features.rows, kind="stable")
    lengths = np.bincount(features.rows, minlength=len(row_indices))
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "label": labels,
        "is_scored": is_scored,
        "teaches": labels == known_labels[row_indices],
        "votes": matrix_to_lists(votes),
        "columns": to_list_array(features.columns[order].astype(np.int32), lengths),
        "values": to_list_array(features.values[order].astype(np.float32), lengths),
    }


def _build_feature_matrix(
    columns: pa.Array, values: pa.Array, num_features: int
) -> SparseMatrix:
    coo_arrays = (
        pc.list_parent_indices(columns),
        pc.list_flatten(columns),
        pc.list_flatten(values),
    )
    return SparseMatrix(*map(np.asarray, coo_arrays), (len(columns), num_features))
