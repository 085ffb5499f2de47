"""Word shingling and b-bit MinHash sketches (Li and König, "b-bit minwise hashing")."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millwright.llm.arrays import (
    HASH_MULTIPLIERS,
    TokenizedTexts,
    lengths_to_offsets,
    chunks,
    to_list_array,
    to_struct_array,
    mix_hashes,
    sorted_distinct,
    window_hashes,
)

SKETCH_SCHEMA = (
    "n_shingles long, set_id binary, signature array<long>, buckets array<long>"
)

# Sized so that a batch of shingles stays in the CPU cache across all permutations.
_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`. With the defaults, a pair exactly at the threshold has a
    one-in-a-million chance of matching in none of the `bands`, and its similarity estimate, using
    `bits` per MinHash value, falls below the cutoff with probability `miss_rate`. Both false
    negative rates drop quickly above the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 51
    band_rows: int = 5
    bits: int = 4
    miss_rate: float = 1e-6

    @property
    def _plane_words(self) -> int:
        """Number of words per signature bit plane. Each word packs one bit of 64 MinHash values."""
        return ceil(self.bands * self.band_rows / 64)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted, distinct 64-bit shingle hashes of each text, ignoring ASCII case.

        A text shorter than the shingle size is treated as a single shingle.
        """
        tokens = TokenizedTexts.split(pc.ascii_lower(texts))
        hashes = tokens.hashes()
        shingle_size = self.shingle_words
        shingles = window_hashes(hashes, shingle_size)
        sets = [
            (
                sorted_distinct(shingles[start : stop - shingle_size + 1])
                if stop - start >= shingle_size
                else window_hashes(hashes[start:stop], shingle_size)[:1]
            )
            for start, stop in pairwise(tokens.bounds.tolist())
        ]
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set hash, packed signature and LSH buckets."""
        sets = self.shingle_sets(texts)
        minima = np.concatenate(
            [self._minima(batch) for batch in chunks(sets, _SHINGLE_BATCH_SIZE)]
        )
        low_bytes = minima.astype(np.uint8)
        bit_planes = [
            np.packbits(low_bytes & (1 << bit), axis=1) for bit in range(self.bits)
        ]
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = (
                buckets * HASH_MULTIPLIERS[0]
                + minima[:, row :: self.band_rows][:, : self.bands]
            )
        shingles = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy()
        set_ids = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return to_struct_array(
            n_shingles=np.diff(offsets).astype(np.int64),
            set_id=pa.array(set_ids, pa.binary()),
            signature=_rows(np.hstack(bit_planes)),
            buckets=_rows(buckets),
        )

    def _minima(self, sets: pa.ListArray) -> np.ndarray:
        """Return each set's minimum per permutation, rehashed so that the low bits are unbiased."""
        seeds = mix_hashes(
            np.arange(1, 64 * self._plane_words + 1, dtype=np.uint64)
            * HASH_MULTIPLIERS[0]
        )
        sizes = sets.value_lengths().to_numpy()
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd factor permutes the odd 32-bit integers.
        shingles = sets.flatten().to_numpy().astype(np.uint32) | 1
        permuted = np.empty_like(shingles)
        nonempty_minima = np.empty((len(seeds), len(starts)), np.uint32)
        for factor, minimum in zip(seeds.astype(np.uint32) | 1, nonempty_minima):
            np.minimum.reduceat(
                np.multiply(shingles, factor, out=permuted), starts, out=minimum
            )
        minima = np.zeros((len(sets), len(seeds)), np.uint64)
        minima[sizes > 0] = nonempty_minima.T
        return mix_hashes((minima + seeds) * HASH_MULTIPLIERS[1])

    def estimate(self, left: str, right: str) -> str:
        """Build SQL estimating Jaccard similarity from two signatures, corrected for collisions."""
        num_words = self._plane_words
        collision_prob = 2.0**-self.bits
        mismatch_counts = []
        for word_index in range(num_words):
            indices = range(word_index, num_words * self.bits, num_words)
            mismatch_mask = " | ".join(f"({left}[{i}] ^ {right}[{i}])" for i in indices)
            mismatch_counts.append(f"bit_count({mismatch_mask})")
        return f"(1 - ({' + '.join(mismatch_counts)}) / {64 * num_words * (1 - collision_prob)}D)"

    @property
    def least_estimate(self) -> float:
        """Cutoff on estimated similarity that keeps the false negative rate below `miss_rate`."""
        n = 64 * self._plane_words
        collision_prob = 2.0**-self.bits
        mismatch_prob = (1 - self.percent / 100) * (1 - collision_prob)
        pmf = (
            comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            for k in range(n)
        )
        max_mismatches = sum(cdf < 1 - self.miss_rate for cdf in accumulate(pmf))
        return 1 - (max_mismatches + 0.5) / (n * (1 - collision_prob))

    def suffices(self, overlap: str, left_size: str, right_size: str) -> str:
        """Build a SQL predicate for the Jaccard threshold from the intersection and set sizes."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({left_size} + {right_size})"


def _rows(matrix: np.ndarray) -> pa.ListArray:
    packed = np.ascontiguousarray(matrix).view(np.int64)
    return to_list_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
