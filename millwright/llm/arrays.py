"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Odd 64-bit multipliers with well-distributed bits: the golden ratio and two SplitMix64 constants.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def chunks(values: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_size` bytes or list elements. No value is split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // chunk_size)
    )
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = 2**21
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` one chunk at a time to bound memory usage."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunks(values, chunk_size)])

    return arrow_udf(apply_in_chunks, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose i-th list is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def find_in_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of `values` found in ascending `sorted_keys`, and their positions in it."""
    if not len(sorted_keys):
        return np.empty(0, int), np.empty(0, int)
    positions = np.searchsorted(sorted_keys[:-1], values)
    match_indices = np.flatnonzero(sorted_keys[positions] == values)
    return match_indices, positions[match_indices]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that low and high bits are equally well distributed."""
    mixed = hashes ^ (hashes >> 32)
    mixed *= HASH_MULTIPLIERS[2]
    mixed ^= mixed >> 32
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position. Windows at the end are truncated."""
    combined = hashes.copy()
    for offset in range(1, window_size):
        combined[:-offset] *= HASH_MULTIPLIERS[0]
        combined[:-offset] += hashes[offset:]
    return mix_hashes(combined)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text i is `codes[bounds[i]:bounds[i + 1]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(words.indices.to_numpy(), words.dictionary, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike dictionary codes, hashes are stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]
