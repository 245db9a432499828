"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is recursively split at its midpoint, ignoring token boundaries, into short chunks
(leaves). The chunks are encoded in separate tasks and merged pairwise. Tokens near a chunk boundary
may be wrong, so each merge re-encodes a window around the boundary, doubling the window until the
result matches the existing tokens on both sides.

The result is exact. A token sequence is the BPE encoding of its text if every adjacent pair is the
encoding of its own bytes, so two encodings can be spliced at any token they share. That token only
has to be far enough from the boundaries for pre-tokenization to match that of the full text.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.batches import Columns, arrow_schema, to_list_array, map_slices
from starmill.llm.corpus import select_texts

LEAF_SIZE = 16_384

# Byte-level BPE pre-tokenizer regex. The usual ``\s+(?!\S)`` is matched 1,000 characters at a time,
# which gives the same splits but avoids a regex stack overflow on very long runs of whitespace.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"

# A split position depends on at most 8 characters (up to 4 bytes each) on either side.
_PATTERN_LOOKAHEAD = 32

_INITIAL_WINDOW_SIZE = 64

# Bytes that map to themselves in a vocabulary file. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer defined by token bytes indexed by id (in merge order) and special tokens."""

    tokens: Sequence[bytes]
    special: Mapping[str, int]

    def __reduce__(self) -> tuple:
        return type(self), (self.tokens, self.special)

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if token_id not in special_ids
        }
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(self.special),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _sizes(self) -> np.ndarray:
        return pc.binary_length(self._spellings).to_numpy()

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids. Special tokens in the text are recognised; none are added."""
        return self._engine.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pc.binary_join(
            to_list_array(self._spellings.take(ids.flatten()), lengths), b""
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        left = self.concatenate(chunks[:middle])
        right = self.concatenate(chunks[middle:])
        combined = np.concatenate([left, right])
        window_size = _INITIAL_WINDOW_SIZE
        while (repaired := self._mend(combined, len(left), window_size)) is None:
            window_size *= 2
        return repaired

    def _mend(
        self, ids: np.ndarray, boundary: int, window_size: int
    ) -> np.ndarray | None:
        """Re-encode ``window_size`` tokens on each side of ``boundary`` and splice them in.

        Returns None if either side has no safe splice point.
        """
        start = max(boundary - window_size, 0)
        end = min(boundary + window_size, len(ids))
        while start > 0 and self._continues_character(ids[start]):
            start -= 1
        while end < len(ids) and self._continues_character(ids[end]):
            end += 1
        old_ids = ids[start:end]
        new_ids = self.encode(self._engine.decode(old_ids.tolist()))

        old_ends = np.cumsum(self._sizes[old_ids])
        new_ends = np.cumsum(self._sizes[new_ids])
        _, old_indices, new_indices = np.intersect1d(
            old_ends << 32 | old_ids,
            new_ends << 32 | new_ids,
            assume_unique=True,
            return_indices=True,
        )
        margin = _PATTERN_LOOKAHEAD + max(
            (len(name.encode()) for name in self.special), default=0
        )
        match_ends = old_ends[old_indices]
        boundary_offset = self._sizes[ids[start:boundary]].sum()
        match_starts = match_ends - self._sizes[old_ids[old_indices]]

        def find_splice_point(low: int, high: int) -> tuple[int, int] | None:
            safe = np.flatnonzero(
                (match_starts >= low + margin) & (match_ends <= high - margin)
            )
            return (old_indices[safe[0]], new_indices[safe[0]]) if len(safe) else None

        left = (0, 0) if start == 0 else find_splice_point(0, boundary_offset)
        right = (
            (len(old_ids), len(new_ids))
            if end == len(ids)
            else find_splice_point(boundary_offset, old_ends[-1])
        )
        if left is None or right is None:
            return None
        return np.r_[
            ids[: start + left[0]], new_ids[left[1] : right[1]], ids[start + right[0] :]
        ]

    def _continues_character(self, token_id: int) -> bool:
        return self.tokens[token_id][0] & 0xC0 == 0x80


def load_byte_bpe(path: str) -> ByteBpe:
    """Load a byte-level BPE file in ``tokenizers`` format. Executors do not need the file."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError(f"the ids in {path} are not in merge order")

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = {
        token_id: name.translate(codepoint_to_byte).encode("latin-1")
        for name, token_id in model["vocab"].items()
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    tokens |= {token_id: name.encode() for name, token_id in special_tokens.items()}
    return ByteBpe(
        [tokens[token_id] for token_id in range(len(tokens))], special_tokens
    )


def encode_documents(
    docs: DataFrame,
    bpe: ByteBpe,
    leaf_size: int = LEAF_SIZE,
    round_trip: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, the ``carried`` columns and the token ``ids``.

    Texts over ``leaf_size`` bytes are encoded in chunks of at most that many characters; only those
    texts are shuffled. ``round_trip`` adds a ``decoded`` column with the ids decoded back to text.
    An empty text yields an empty array, and duplicate rows are preserved.
    """
    metadata = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), *carried).alias(
        "owner"
    )
    texts = select_texts(docs, metadata).drop("doc_id")
    is_long = F.octet_length("text") > leaf_size
    metadata_ddl = f"owner {texts.schema['owner'].dataType.simpleString()}"
    ddl = f"{metadata_ddl}, ids array<int>" + (", decoded string" if round_trip else "")
    schema = arrow_schema(ddl)

    def build_output(row_metadata: pa.Array, encodings: list[np.ndarray]) -> Columns:
        ids = to_list_array(np.concatenate(encodings), list(map(len, encodings)))
        decoded = {"decoded": bpe.decode(ids)} if round_trip else {}
        return {"owner": row_metadata, "ids": ids, **decoded}

    def encode_short_texts(batch: pa.RecordBatch) -> Columns:
        return build_output(
            batch["owner"], list(map(bpe.encode, batch["text"].to_pylist()))
        )

    def encode_leaves(batch: pa.RecordBatch) -> Columns:
        packed = [bpe.encode(text).tobytes() for text in batch["text"].to_pylist()]
        return dict(zip(batch.column_names, batch.columns), packed=packed)

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        packed = leaves.sort_by("leaf")["packed"].to_pylist()
        ids = bpe.concatenate([np.frombuffer(chunk, np.int32) for chunk in packed])
        output_batch = pa.record_batch(
            build_output(leaves["owner"][:1].combine_chunks(), [ids]), schema
        )
        return pa.Table.from_batches([output_batch] * leaves["count"][0].as_py())

    long_texts = texts.filter(is_long).withColumn(
        "version", F.xxhash64("owner", "text")
    )
    leaf_key_ddl = f"{metadata_ddl}, version long, leaf int"
    leaves = map_slices(
        long_texts,
        partial(_split_into_leaves, leaf_size),
        f"{leaf_key_ddl}, text string",
    )
    distinct_leaves = leaves.groupBy(*leaves.columns).count()
    encoded_leaves = map_slices(
        distinct_leaves, encode_leaves, f"{leaf_key_ddl}, count long, packed binary"
    )
    leaves_by_text = encoded_leaves.withColumn("doc_id", F.col("owner.doc_id")).groupBy(
        "doc_id", "version"
    )
    encoded_long_texts = leaves_by_text.applyInArrow(merge_leaves, ddl)
    result = map_slices(texts.filter(~is_long), encode_short_texts, ddl).unionByName(
        encoded_long_texts
    )
    return result.select("owner.*", *result.columns[1:])


def decode_ids(ids: Column, bpe: ByteBpe) -> Column:
    """Decode token id arrays to text. Null yields an empty string; invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return bpe.decode(id_lists)

    return F.make_valid_utf8(decode(ids).cast("string"))


def _split_into_leaves(leaf_size: int, batch: pa.RecordBatch) -> Columns:
    row_indices, leaf_indices, leaves = [], [], []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        num_leaves = 1 << ((len(text) - 1) // leaf_size).bit_length()
        row_indices += [row_index] * num_leaves
        leaf_indices += range(num_leaves)
        boundaries = (i * len(text) // num_leaves for i in range(num_leaves + 1))
        leaves += (text[start:end] for start, end in pairwise(boundaries))
    keys = {name: batch[name].take(row_indices) for name in ("owner", "version")}
    return keys | {"leaf": leaf_indices, "text": leaves}
