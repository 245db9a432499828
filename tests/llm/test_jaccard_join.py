"""Test the parity-sketch Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.components import connected_components
from starmill.llm.jaccard_join import find_near_duplicates
from starmill.llm.parity_sketches import SizeBands, build_parity_sketches, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    usable,
)
from tests.support import create_df, rows


def shingles(text, length=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_clusters(data, shingle_words=5, threshold_pct=75):
    sets, labels = [shingles(text, shingle_words) for _, text in data], list(
        range(len(data))
    )
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            old_label, new_label = labels[j], labels[i]
            labels = [new_label if label == old_label else label for label in labels]
    min_ids = dict(sorted(zip(labels, (doc_id for doc_id, _ in data)), reverse=True))
    cluster_sizes = Counter(labels)
    return sorted(
        (n, len(s), min_ids[c], cluster_sizes[c])
        for (n, _), s, c in zip(data, sets, labels)
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def build_adversarial_corpus():
    """Build a corpus with pairs on both sides of the similarity threshold.

    Includes a large cluster, a chain of edits, prefixes of one text and a widely shared passage.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(1, 130), rng.randint(0, 9), rng)
        for _ in range(150)
    ]
    chain = [generate_text(2, 64)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    texts += chain
    texts += [
        " ".join(generate_text(3, 300).split()[:n])
        for n in [*range(1, 14), 52, 68, 100, 132]
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(n, rng.randint(5, 40))}"
        for n in range(100, 200)
    ]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        (10, apply_random_edits(generate_text(9, 30_000), 300, rng)),
        *enumerate(texts, start=20),
    ]


def test_sketch_distances_never_exceed_the_symmetric_difference():
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(5, 200), num_edits, rng)
        for num_edits in range(25)
    ]
    sets = shingle_sets(pa.array(texts), 5)
    assert sets.sizes.tolist() == [len(shingles(text)) for text in texts]
    sketches = build_parity_sketches(sets.split(), 512)
    parts = SizeBands(Fraction(3, 4)).filled_parts(sets, 0)
    for i, j in combinations(range(len(texts)), 2):
        difference = len(shingles(texts[i]) ^ shingles(texts[j]))
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= difference
        unmatched = np.setdiff1d(
            parts.keys[parts.owners == i], parts.keys[parts.owners == j]
        )
        assert len(unmatched) <= difference


def test_small_blocks_match_brute_force(spark, any_size):
    data = build_adversarial_corpus()
    result = find_near_duplicates(create_documents_df(spark, data), block_weight=6_000)
    assert rows(result) == brute_force_clusters(usable(data))


def test_supports_custom_shingle_size_and_threshold(spark):
    data = [*build_adversarial_corpus(), (7, generate_text(2, 64))]
    assert rows(
        find_near_duplicates(create_documents_df(spark, data), 2, 0.6)
    ) == brute_force_clusters(usable(data), 2, 60)


def test_matches_sets_that_share_only_empty_partitions(spark):
    words = [f"w{n}" for n in range(1_000)]
    in_first_partition = shingle_sets(pa.array(words), 1).values >> 58 == 0
    partition_words = np.array(words)[in_first_partition]
    docs = create_documents_df(
        spark, [(1, " ".join(partition_words[:3])), (2, " ".join(partition_words[:4]))]
    )
    assert rows(find_near_duplicates(docs, shingle_words=1)) == [
        (1, 3, 1, 2),
        (2, 4, 1, 2),
    ]


@pytest.mark.parametrize("data", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, data):
    assert rows(
        find_near_duplicates(create_documents_df(spark, data))
    ) == brute_force_clusters(usable(data))


def test_long_ordered_chain_forms_one_component(spark):
    edges = [(n, n + 1) for n in range(40)] + [(100, 101)]
    labels = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    assert (
        len({labels[n] for n in range(41)}) == 1
        and labels[100] == labels[101] != labels[0]
    )


def test_stored_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.jaccard_components(spark, small_dir)) == expected
