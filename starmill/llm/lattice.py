"""Segmentation lattice over all ways to split words into the pieces of a subword vocabulary."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from starmill.llm.batches import get_string_buffers, run_starts

# Indices of the two special pieces that every model appends to its vocabulary.
UNKNOWN, END = -2, -1

_NUM_CODE_POINTS = 0x110000

# Zipf-Mandelbrot offset: the piece of rank r has probability proportional to 1 / (r + offset).
_RANK_OFFSET = 10


@dataclass(frozen=True)
class PieceModel:
    """A unigram model over ``pieces``, where a leading space marks the start of a word.

    ``scores`` holds natural log probabilities, with ``UNKNOWN`` and ``END`` last. The pieces are
    stored in a trie: ``branches[n]`` encodes the parent node and code point leading to node
    ``n + 1``, and ``endings[n]`` is the index of the piece ending at that node, or -1 if none.
    """

    pieces: list[str]
    scores: np.ndarray
    branches: np.ndarray
    endings: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> "PieceModel":
        """Build a normalised model from log scores. ``UNKNOWN`` and ``END`` get the lowest one."""
        transitions, piece_by_node = {}, {}
        for piece_id, piece in enumerate(scores):
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(transitions) + 1
                )
            piece_by_node[node] = piece_id
        log_scores = np.array([*scores.values(), *[min(scores.values())] * 2])
        endings = np.array(
            [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
        )
        return cls(
            list(scores),
            log_scores - np.logaddexp.reduce(log_scores),
            np.array(list(transitions)),
            endings,
        )

    def updated(self, counts: np.ndarray) -> "PieceModel":
        """Return a model re-estimated from ``counts``.

        The current scores act as a prior with a total weight of one pseudo-count per piece.
        """
        smoothed_counts = counts + len(counts) * np.exp(self.scores)
        return replace(self, scores=np.log(smoothed_counts / smoothed_counts.sum()))


def load_pieces(path: str) -> PieceModel:
    """Load the pieces of a SentencePiece model that can occur in words without uppercase A to Z.

    Unigram model scores are already log probabilities. BPE model scores are only ranks, so they
    are converted to probabilities using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, special_checks = {}, (
        processor.IsControl,
        processor.IsUnknown,
        processor.IsByte,
    )
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id).replace("▁", " ")
        is_normal = not any(check(piece_id) for check in special_checks)
        if (
            is_normal
            and " " not in piece[1:]
            and piece.encode() == piece.encode().lower()
        ):
            scores[piece] = processor.get_score(piece_id)
    if all(score.is_integer() for score in scores.values()):
        ranked = enumerate(sorted(scores, key=scores.get, reverse=True))
        scores = {piece: -math.log(rank + _RANK_OFFSET) for rank, piece in ranked}
    return PieceModel.from_scores(scores)


class Lattice:
    """A lattice over a batch of words, with an edge from start to end of every piece match.

    The likelihood factorises at any position that no edge crosses. The lattice is split into short
    *segments* at those positions, and the forward and backward passes are vectorised across them.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        utf32_bytes = (
            get_string_buffers(prefixed_words)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, np.int32)
        starts, ends, self._pieces = _find_pieces(model, code_points)
        self._size = len(model.scores)
        # Unknown characters are modelled as uniformly distributed over all code points.
        unknown_penalty = np.where(
            self._pieces == UNKNOWN, math.log(_NUM_CODE_POINTS), 0
        )
        self._scores = model.scores[self._pieces] - unknown_penalty

        max_ends = np.zeros(len(code_points) + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        boundaries = np.flatnonzero(is_boundary)
        self._segments = (np.cumsum(is_boundary, dtype=np.int32) - 1)[starts]
        # Offset node ids so that a segment's last node is distinct from the next segment's first.
        self._from, self._to = starts + self._segments, ends + self._segments
        self._first = boundaries[:-1] + np.arange(len(boundaries) - 1)
        self._last = self._first + np.diff(boundaries)
        self._word_starts = np.flatnonzero(code_points[boundaries[:-1]] == ord(" "))
        self._forward = self._sweep(self._from, self._to, self._first)

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all segmentations."""
        return np.add.reduceat(self._forward[self._last], self._word_starts)

    def expected_counts(self, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``weights``."""
        backward = self._sweep(self._to, self._from, self._last)
        edge_log_probs = self._forward[self._from] + self._scores + backward[self._to]
        posteriors = np.exp(edge_log_probs - self._forward[self._last][self._segments])
        segment_weights = np.repeat(
            weights, np.diff(self._word_starts, append=len(self._last))
        )
        edge_counts = posteriors * segment_weights[self._segments]
        return np.bincount(self._pieces % self._size, edge_counts, self._size)

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return each node's log probability, summed over all paths from its segment's origin."""
        log_probs = np.full(self._last[-1] + 1, -np.inf)
        log_probs[origins] = 0
        for edges in _group_by_depth(np.abs(targets - origins[self._segments])):
            np.logaddexp.at(
                log_probs,
                targets[edges],
                log_probs[sources[edges]] + self._scores[edges],
            )
        return log_probs


def _find_pieces(model: PieceModel, code_points: np.ndarray) -> list[np.ndarray]:
    """Return each edge's start, end and piece by traversing the trie from all positions at once."""
    branch_index, edges = pd.Index(model.branches), []
    starts = np.arange(len(code_points), dtype=np.int32)
    nodes = np.zeros(len(code_points), np.int64)
    while len(starts):
        length = len(edges) + 1
        branch_ids = branch_index.get_indexer(
            nodes * _NUM_CODE_POINTS + code_points[starts + length - 1]
        )
        pieces = np.where(branch_ids >= 0, model.endings[branch_ids], -1)
        if length == 1:
            pieces[pieces == -1] = UNKNOWN
        is_match = pieces != -1
        edges.append((starts[is_match], starts[is_match] + length, pieces[is_match]))
        can_extend = (branch_ids >= 0) & (starts + length < len(code_points))
        starts = starts[can_extend]
        nodes = branch_ids[can_extend] + 1
    return [np.concatenate(column) for column in zip(*edges)]


def _group_by_depth(depths: np.ndarray) -> Iterator[np.ndarray]:
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    for start, end in pairwise([*run_starts(depths[order]), len(order)]):
        yield order[start:end]
