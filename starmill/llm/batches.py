"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray | list]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to the Arrow schema for a task's output batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``slice_bytes`` of ``column`` data.

    Rows are never split, so task memory depends on the longest value. To limit memory further, the
    session's maximum Arrow batch size is set to ``SLICE_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).to_numpy()
            byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
            for start, end in pairwise(
                [*run_starts(byte_offsets // slice_bytes), len(batch)]
            ):
                columns = func(batch.slice(start, end - start))
                yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_batches, ddl)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens in text order; ``codes`` index into the ``spellings`` vocabulary."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the tokens of each text."""
        return np.bincount(self.rows, values[self.codes], len(self.per_text)).astype(
            np.float64
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row index, token code) pairs as two parallel arrays."""
        pairs = np.sort(self.rows << 32 | self.codes)
        pairs = pairs[run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize by lowercasing ASCII letters and splitting on ASCII whitespace."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def dictionary_encode_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    """Dictionary-encode one list of tokens per text, dropping empty tokens."""
    tokens = token_lists.flatten()
    rows = pc.list_parent_indices(token_lists)
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    if is_non_empty.false_count:
        tokens = tokens.filter(is_non_empty)
        rows = rows.filter(is_non_empty)
    encoded = tokens.dictionary_encode()
    rows = rows.to_numpy()
    token_counts = np.bincount(rows, minlength=len(token_lists))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows, token_counts
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
