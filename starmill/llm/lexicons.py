"""Mine a lexicon of words and stems that indicate toxicity from a labelled document sample."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import batches
from starmill.llm.batches import Columns, TokenizedTexts, map_slices
from starmill.llm.corpus import checkpoint_and_cleanup
from starmill.operators.joins import lookup_join

STEM_LENGTHS = (4, 5, 6, 7, 8)

# A term's likelihood ratio compares the hypothesis that this fraction of its occurrences are toxic
# with the null hypothesis that it occurs at random.
_TOXIC_SHARE = 0.95

# Near-duplicates must match on this many MinHashes and reach this word trigram Jaccard similarity.
_FAMILY_HASHES, _COPY_JACCARD = 4, 0.5

_LABELLED_SCHEMA = "doc_id long, label int, text string"

_MAX_TERM_LENGTH = 64
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚¡¿…–—"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class MinedLexicon:
    """Stems and space-terminated whole words, with their toxicity log-likelihood ratios.

    ``gains`` holds the contribution to ``evidence`` of one occurrence in a clean document and of
    one in a toxic document.
    """

    terms: pa.Array
    evidence: np.ndarray
    gains: tuple[float, float]

    def weigh(
        self, words: TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching words, and their term and evidence at each stem length.

        The whole word comes first, followed by the stems. Each text's own contribution, based on
        its entry in ``labels``, is subtracted (leave-one-out), so the lexicon performs no better
        on its training sample than on unseen texts.
        """
        terminated_words = pc.binary_join_element_wise(
            words.spellings.cast(pa.string()), "", " "
        )
        forms = [
            terminated_words,
            *(pc.utf8_slice_codeunits(terminated_words, 0, n) for n in STEM_LENGTHS),
        ]
        term_indices = batches.index_in(pa.concat_arrays(forms), self.terms).reshape(
            len(forms), -1
        )
        matched = np.flatnonzero((term_indices >= 0).any(axis=0)[words.codes])
        row_word_keys = words.rows[matched] << 32 | words.codes[matched]
        row_word_keys, inverse = np.unique(row_word_keys, return_inverse=True)
        rows = row_word_keys >> 32
        terms = term_indices[:, row_word_keys & 0xFFFFFFFF]

        gain = np.select([labels == 0, labels == 1], self.gains)[rows]
        evidence = np.append(self.evidence, -np.inf)[terms]
        for level, term in enumerate(terms):
            row_terms = np.unique_all(rows << 32 | term + 1)
            evidence[level] -= gain * row_terms.counts[row_terms.inverse_indices]
        return matched, terms[:, inverse], evidence[:, inverse]


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase words with punctuation removed."""
    data, offsets = batches.get_string_buffers(texts)
    buffers = map(pa.py_buffer, (offsets, _PUNCTUATION_TO_SPACE[data]))
    words = batches.split_words(pa.LargeStringArray.from_buffers(len(texts), *buffers))
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.spellings, _UNICODE_PUNCTUATION)
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    return TokenizedTexts(normalized.dictionary, codes, words.rows, words.per_text)


def mine_lexicon(labelled: DataFrame, max_terms: int) -> MinedLexicon:
    """Mine the ``max_terms`` most predictive terms from ``doc_id``, ``text`` and ``label`` rows.

    Most near-duplicates are counted only once. Otherwise every word of a heavily duplicated text
    would appear predictive.
    """
    deduplicated = _drop_near_duplicates(labelled)
    doc_freqs = map_slices(
        deduplicated, _count_document_frequencies, "word string, clean long, toxic long"
    )
    sum_exprs = (F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    doc_freqs = checkpoint_and_cleanup(
        doc_freqs.filter(F.length("word") < _MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(*sum_exprs),
        "uses",
    )

    clean_total, toxic_total = doc_freqs.agg(*sum_exprs).first()
    if not clean_total or not toxic_total:
        return MinedLexicon(pa.array([], pa.string()), np.zeros(0), (0.0, 0.0))
    base_rate = min(toxic_total / (clean_total + toxic_total), 0.5)
    gains = math.log((1 - _TOXIC_SHARE) / (1 - base_rate)), math.log(
        _TOXIC_SHARE / base_rate
    )

    terminated_word = F.concat("word", F.lit(" "))
    forms = F.array_distinct(
        F.array(
            terminated_word, *(F.substring(terminated_word, 1, n) for n in STEM_LENGTHS)
        )
    )
    term_counts = (
        doc_freqs.withColumn("term", F.explode(forms)).groupBy("term").agg(*sum_exprs)
    )
    evidence = F.col("clean") * gains[0] + F.col("toxic") * gains[1]
    predictive_terms = term_counts.select("term", evidence.alias("evidence")).filter(
        "evidence > 0"
    )
    top_terms = (
        predictive_terms.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()
    )
    return MinedLexicon(
        top_terms["term"].combine_chunks(), top_terms["evidence"].to_numpy(), gains
    )


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Keep the first document per MinHash bucket, plus one copy of each text dissimilar to it."""
    bucketed = checkpoint_and_cleanup(
        map_slices(
            labelled, _add_minhash_signature, f"{_LABELLED_SCHEMA}, family long"
        ),
        "families",
    )
    first_doc = F.min(F.struct("doc_id", "label", "text")).alias("first")
    representatives = checkpoint_and_cleanup(
        bucketed.groupBy("family").agg(first_doc), "originals"
    )
    representative_texts = representatives.select(
        "family", F.col("first.text").alias("kept")
    )
    candidates = lookup_join(
        bucketed, representative_texts, ["family"], "inner", "doc_id"
    ).filter("text != kept")
    dissimilar = (
        map_slices(candidates, _filter_dissimilar, _LABELLED_SCHEMA)
        .groupBy("text")
        .agg(first_doc)
    )
    return representatives.select("first.*").unionByName(dissimilar.select("first.*"))


def _add_minhash_signature(batch: pa.RecordBatch) -> Columns:
    """Add ``family``, a hash of several trigram MinHashes that near-duplicates likely share."""
    rows, trigrams = _hash_trigrams(batch["text"])
    text_hashes = batches.hash_strings(batch["text"])
    signature = np.zeros(len(batch), np.uint64)
    for _ in range(_FAMILY_HASHES):
        min_hashes = text_hashes.copy()
        np.minimum.at(min_hashes, rows, trigrams)
        signature, text_hashes, trigrams = map(
            batches.scramble, (3 * signature + min_hashes, text_hashes, trigrams)
        )
    return {
        **dict(zip(batch.column_names, batch.columns)),
        "family": signature.view(np.int64),
    }


def _filter_dissimilar(batch: pa.RecordBatch) -> Columns:
    """Keep rows whose ``text`` and ``kept`` are below the trigram Jaccard similarity threshold."""
    trigrams_by_column = [
        np.split(trigrams, np.searchsorted(rows, np.arange(1, len(batch))))
        for rows, trigrams in (
            _hash_trigrams(batch["text"]),
            _hash_trigrams(batch["kept"]),
        )
    ]
    jaccard = np.array(
        [
            len(np.intersect1d(*pair)) / len(np.union1d(*pair))
            for pair in zip(*trigrams_by_column)
        ]
    )
    dissimilar = batch.drop_columns("kept").filter(jaccard < _COPY_JACCARD)
    return dict(zip(dissimilar.column_names, dissimilar.columns))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word trigram."""
    words = split_normalized_words(texts)
    word_hashes = batches.hash_strings(words.spellings)[words.codes]
    trigrams = batches.scramble(
        word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:]
    )
    is_same_row = words.rows[:-2] == words.rows[2:]
    return words.rows[2:][is_same_row], trigrams[is_same_row]


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    """Count the clean and toxic texts that contain each word."""
    words = split_normalized_words(batch["text"])
    rows, codes = words.distinct()
    is_toxic = batch["label"].to_numpy()[rows] == 1
    vocab_size = len(words.spellings)
    return {
        "word": words.spellings,
        "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
        "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
    }
