"""Lexicon and regex voters (labelling functions) for toxicity, and classifier feature extraction."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.batches import index_in
from starmill.llm.label_model import ABSTAIN, AGAINST, FOR
from starmill.llm.lexicons import MinedLexicon, split_normalized_words
from starmill.llm.logistic import SparseMatrix

# Common abusive words in English, Spanish, French and German. Corpus-specific terms are mined
# from the labelled documents.
WORD_LISTS = {
    "insults": """
        bastard connard cretin crétin dimwit dummkopf estúpido gilipollas halfwit idiot idiota
        idiots imbecile imbécil imbécile jerk loser losers moron morons scum scumbag trottel
        """.split(),
    "contempt": """
        brainless despicable disgusting dumb pathetic repulsive stupid vile worthless
        """.split(),
    "profanity": """
        arschloch asshole bitch bullshit fuck fucking joder merde mierda putain scheiße shit
        """.split(),
}

# Abusive phrases, as case-insensitive RE2 patterns.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such )?an? (?:\w+ )?(?:idiot|fool|joke|disgrace)\b",
    "threat": r"\b(?:i will|i'll|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#@!]+t|b[*#@!]+tch|a[*$]{2}hole)",
}

# Each evidence threshold defines one voter for mined words and one for mined stems.
EVIDENCE_LEVELS = (4.0, 7.0, 12.0, 20.0)

# Hit density thresholds (hits per word). A lexicon stops voting non-toxic at the first and votes
# toxic at the second (given at least two hits). Density features are capped at the third.
_STRAY, _DENSE, _SATURATED = 0.002, 0.005, 0.02

# Sliding window size in words. A window's own density is used once it reaches ``_SATURATED``.
_PASSAGE_WORDS = 300


@dataclass(frozen=True)
class VoterEnsemble:
    """All voters: one per word list, two per mined lexicon evidence level, and one per pattern."""

    word_lists: Mapping[str, Sequence[str]]
    mined: MinedLexicon
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        mined_names = [
            f"mined_{kind}_{threshold:g}"
            for kind in ("words", "stems")
            for threshold in EVIDENCE_LEVELS
        ]
        return [*self.word_lists, *mined_names, *self.patterns]

    @property
    def summary_features(self) -> int:
        """Number of summary features: an intercept, two per lexicon and one per pattern.

        They are followed by one feature per mined term.
        """
        return 1 + 2 * len(self.names) - len(self.patterns)

    def examine(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, SparseMatrix]:
        """Return the vote matrix and the feature matrix, each with one row per text.

        ``labels`` marks the texts that the lexicon was mined from.
        """
        words = split_normalized_words(texts)
        num_texts = len(texts)
        match_positions, terms, evidence = self.mined.weigh(words, labels)
        max_evidence = evidence.max(axis=0)
        word_list_masks = [
            (index_in(words.spellings, pa.array(entries, pa.string())) >= 0)[
                words.codes
            ]
            for entries in self.word_lists.values()
        ]
        mined_positions = [
            match_positions[scores >= threshold]
            for scores in (evidence[0], max_evidence)
            for threshold in EVIDENCE_LEVELS
        ]
        hit_positions = [*map(np.flatnonzero, word_list_masks), *mined_positions]
        hit_counts = np.stack(
            [
                np.bincount(words.rows[pos], minlength=num_texts)
                for pos in hit_positions
            ],
            1,
        )
        word_counts = np.maximum(words.per_text, 1)
        density = np.stack(
            [_hit_density(words.rows[pos], pos, word_counts) for pos in hit_positions],
            1,
        )
        pattern_matches = np.zeros((num_texts, len(self.patterns)), bool)
        for column, pattern in enumerate(self.patterns.values()):
            pattern_matches[:, column] = pc.match_substring_regex(
                texts, pattern, ignore_case=True
            )

        # The short word lists have low recall, so only mined lexicons may vote non-toxic.
        can_vote_against = (np.arange(hit_counts.shape[1]) >= len(word_list_masks)) & (
            len(self.mined.terms) > 0
        )
        conditions = [
            (hit_counts >= 2) & (density >= _DENSE),
            can_vote_against & (density < _STRAY),
        ]
        votes = np.c_[
            np.select(conditions, [FOR, AGAINST], ABSTAIN),
            np.where(pattern_matches, FOR, ABSTAIN),
        ]

        scaled_density = np.minimum(density / _SATURATED, 1)
        summary = np.c_[
            np.ones(num_texts),
            scaled_density,
            scaled_density * (hit_counts >= 2),
            pattern_matches,
        ]
        candidates = np.flatnonzero(max_evidence > 1)
        term_ids = terms[evidence.argmax(axis=0)[candidates], candidates]
        row_term_keys, group_ids = np.unique(
            words.rows[match_positions[candidates]] << 32 | term_ids,
            return_inverse=True,
        )
        term_density = _hit_density(
            group_ids, match_positions[candidates], word_counts[row_term_keys >> 32]
        )
        rows, columns = np.nonzero(summary)
        features = SparseMatrix(
            np.r_[rows, row_term_keys >> 32],
            np.r_[columns, self.summary_features + (row_term_keys & 0xFFFFFFFF)],
            np.r_[summary[rows, columns], np.minimum(term_density / _SATURATED, 1)],
            (num_texts, self.summary_features + len(self.mined.terms)),
        )
        return votes.astype(np.int8), features


def _hit_density(
    group_ids: np.ndarray, positions: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the density of each group of hits in a text, or its peak window density if higher.

    A window may start at any word. Windows below ``_SATURATED`` are ignored, because a few
    unrelated hits will cluster by chance in any sufficiently long text.
    """
    hit_keys = np.sort(group_ids << 32 | positions)
    window_counts = np.searchsorted(hit_keys, hit_keys + _PASSAGE_WORDS) - np.arange(
        len(hit_keys)
    )
    peak_density = np.zeros(len(word_counts))
    np.maximum.at(peak_density, hit_keys >> 32, window_counts / _PASSAGE_WORDS)
    overall_density = np.bincount(group_ids, minlength=len(word_counts)) / word_counts
    return np.maximum(overall_density, peak_density * (peak_density >= _SATURATED))
