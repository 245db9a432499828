"""Language-agnostic text quality features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.batches import (
    TokenizedTexts,
    dictionary_encode_tokens,
    get_string_buffers,
    split_words,
)

_PUNCTUATION_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "marks": _PUNCTUATION_MARKS,
    "exclamations": "!?",
    "symbols": "".join(
        sorted(set(string.punctuation) - set(_PUNCTUATION_MARKS + "!?"))
    ),
}

FEATURES = (
    "size",
    "blank",
    *_CHARACTER_CLASSES,
    "word_length",
    "short_words",
    "long_words",
    "letterless_words",
    "stuttered_words",
    "distinct_words",
    "line_length",
    "unfinished_lines",
    "repeated_lines",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per full text, with each feature scaled to roughly [0, 1]."""
    words = split_words(texts)
    lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    features = _word_features(words) | _line_features(lines)
    features["line_length"] = (
        np.log1p(words.per_text / np.maximum(lines.per_text, 1)) / 10
    )
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)


def _word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    word_counts = words.per_text
    num_texts = len(words.per_text)
    lengths = pc.utf8_length(words.spellings).to_numpy()
    char_counts = words.total(lengths)
    data, offsets = get_string_buffers(words.spellings)

    def char_class_ratio(chars: str) -> np.ndarray:
        in_class = np.isin(np.arange(256), list(chars.encode()))
        counts_per_token = np.diff(np.r_[0, np.cumsum(in_class[data])][offsets])
        return _safe_ratio(words.total(counts_per_token), char_counts)

    has_no_letters = ~np.asarray(pc.match_substring_regex(words.spellings, r"\pL"))
    is_repeat = (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    return {
        "size": np.log1p(word_counts) / 10,
        "blank": word_counts == 0,
        **{name: char_class_ratio(chars) for name, chars in _CHARACTER_CLASSES.items()},
        "word_length": np.log1p(_safe_ratio(char_counts, word_counts)) / 3,
        "short_words": _safe_ratio(words.total(lengths <= 3), word_counts),
        "long_words": _safe_ratio(words.total(lengths >= 20), word_counts),
        "letterless_words": _safe_ratio(words.total(has_no_letters), word_counts),
        "stuttered_words": _safe_ratio(
            np.bincount(words.rows[1:][is_repeat], minlength=num_texts), word_counts
        ),
        "distinct_words": _safe_ratio(
            np.bincount(words.distinct()[0], minlength=num_texts), word_counts
        ),
    }


def _line_features(lines: TokenizedTexts) -> dict[str, np.ndarray]:
    line_bytes = pc.binary_length(lines.spellings).to_numpy()
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.spellings), -1)
    is_unterminated = ~np.asarray(
        pc.is_in(last_chars, value_set=pa.array(list('.!?"”。')))
    )
    rows, codes = lines.distinct()
    total_bytes = lines.total(line_bytes)
    return {
        "unfinished_lines": _safe_ratio(
            lines.total(line_bytes * is_unterminated), total_bytes
        ),
        "repeated_lines": _safe_ratio(
            total_bytes - np.bincount(rows, line_bytes[codes], len(total_bytes)),
            total_bytes,
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
