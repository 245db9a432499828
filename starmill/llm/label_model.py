"""A generative label model that turns noisy labelling function votes into probabilistic labels.

Votes are modelled as generated by a latent label. Labelling functions (LFs) are not assumed to be
independent: each also depends on the other LF that is most informative about it given the label (a
Chow-Liu tree), so ten copies of a rule carry about the same weight as one. The tree and its
probability tables are fitted to the counts of distinct vote patterns by expectation maximisation.
"""

import warnings
from dataclasses import dataclass

import numpy as np

from starmill.llm.logistic import sigmoid

AGAINST, ABSTAIN, FOR = 0, 1, 2
UNLABELLED = -1

# Additive smoothing applied to every table cell, so that no vote has zero probability.
_PSEUDO_COUNT = 0.01

_MAJORITY_PRIOR_WEIGHT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    ``joint[y, i, a, j, b]`` counts the rows with label y where LF i votes a and LF j votes b.
    ``parents`` holds each LF's parent in the dependency tree, which is rooted at LF 0.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        """Counts indexed by label, LF and vote."""
        return self.joint[:, :, :, 0].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each LF, excluding abstentions."""
        counts = self.marginals
        num_votes = counts[:, :, [AGAINST, FOR]].sum(axis=(0, 2))
        return (counts[0, :, AGAINST] + counts[1, :, FOR]) / num_votes

    @property
    def correlations(self) -> np.ndarray:
        """Conditional mutual information of each pair of LFs given the label, in nats."""
        return _mutual_information(self.joint)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        log_probs = np.log(self.marginals[:, 0, votes[:, 0]])
        for child, parent in enumerate(self.parents[1:], start=1):
            pair_counts = self.joint[:, parent, :, child]
            conditional_probs = pair_counts / pair_counts.sum(axis=-1, keepdims=True)
            log_probs += np.log(conditional_probs[:, votes[:, parent], votes[:, child]])
        return sigmoid(log_probs[1] - log_probs[0])


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
) -> LabelModel:
    """Fit a model to the patterns in ``votes``, given their ``counts`` and ``labels``.

    Labels are optional; use ``UNLABELLED`` where unknown. Known labels fix the meaning of the latent
    label, and are upweighted so that their total weight is at least that of the unlabelled rows. If
    they do not cover both classes, a weak majority-vote prior fixes the meaning instead. Fitting
    stops once the mean change in the posteriors is within ``tolerance``, and warns if it has not
    converged after ``max_steps``.
    """
    is_labelled = labels != UNLABELLED
    labelled_weight = max(
        1.0, counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1)
    )
    weights = np.where(is_labelled, labelled_weight, 1.0) * counts
    num_positive = (votes == FOR).sum(axis=1)
    num_votes = (votes != ABSTAIN).sum(axis=1)
    probs = majority_probs = np.where(
        is_labelled, labels, num_positive / np.maximum(num_votes, 1)
    )
    has_both_classes = len(np.unique(labels[is_labelled])) == 2
    model = _estimate_model(
        votes, weights * is_labelled if has_both_classes else weights, probs
    )
    for _ in range(max_steps):
        prev_probs = probs
        probs = np.where(is_labelled, labels, model.posterior(votes))
        prior_adjustment = (
            0 if has_both_classes else _MAJORITY_PRIOR_WEIGHT * (majority_probs - probs)
        )
        model = _estimate_model(votes, weights, probs + prior_adjustment)
        if weights @ np.abs(probs - prev_probs) <= tolerance * weights.sum():
            return model
    warnings.warn(
        f"the label model has not converged in {max_steps} steps", stacklevel=2
    )
    return model


def _estimate_model(
    votes: np.ndarray, weights: np.ndarray, probs: np.ndarray
) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = np.eye(3)[votes].reshape(len(votes), 3 * num_lfs)
    joint = np.stack(
        [
            (one_hot.T * (weights * class_probs)) @ one_hot
            for class_probs in (1 - probs, probs)
        ]
    )
    joint = joint.reshape(2, num_lfs, 3, num_lfs, 3) + _PSEUDO_COUNT
    return LabelModel(joint, _maximum_spanning_tree(_mutual_information(joint)))


def _mutual_information(joint: np.ndarray) -> np.ndarray:
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    expected = marginal_i * marginal_j / joint.sum(axis=(2, 4), keepdims=True)
    return (joint * np.log(joint / expected)).sum(axis=(0, 2, 4)) / joint.sum(
        axis=(0, 2, 4)
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
