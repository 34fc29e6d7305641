"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from taxaforge.functions.arrow import to_lists
from taxaforge.functions.hashing import mix
from taxaforge.llm.corpus import Columns
from taxaforge.llm.words import LOWERCASE_TABLE, TokenizedTexts, reduce_sliding_windows

SKETCH_SCHEMA = (
    "n_shingles long, set_hash binary, signature array<long>, buckets array<long>"
)
SHINGLE_SET_SCHEMA = "shingles array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters, with the Jaccard similarity threshold given as ``percent``.

    With the defaults, a pair exactly at the threshold shares no LSH band with probability 5e-6,
    and its similarity is underestimated by ``tolerance`` standard errors with probability about
    1e-6. Both false negative rates fall quickly as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    n_bands: int = 32
    band_rows: int = 4
    bits: int = 2
    tolerance: float = 5.0
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and signatures must fill 64-bit words"
            )

    @property
    def n_minima(self) -> int:
        return self.n_bands * self.band_rows

    def estimate(self, n_differing):
        """Estimate Jaccard similarity from the count of differing MinHash values (Column or array).

        The estimate corrects for random collisions in the low bits of unequal values.
        """
        collision_prob = 2.0**-self.bits
        return (1 - n_differing / self.n_minima - collision_prob) / (1 - collision_prob)

    def is_plausible(self, n_differing):
        """Return whether the estimated similarity is high enough to warrant an exact comparison."""
        collision_prob = 2.0**-self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return self.estimate(n_differing) >= threshold - self.tolerance * std_error

    def is_similar(self, n_common, size, other_size):
        """Return whether two sets sharing ``n_common`` shingles meet the Jaccard threshold."""
        return 100 * n_common >= self.percent * (size + other_size - n_common)

    def count_differing(self, signature: Column, other: Column) -> Column:
        """Count the MinHash values that differ between two packed signatures."""

        def count_in_word(index: int) -> Column:
            diff_bits = signature[index].bitwiseXOR(other[index])
            shifted = [
                F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)
            ]
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(lsb_mask)
            )

        lsb_mask = F.lit(int(self._lowest_bits.view(np.int64))).cast("long")
        return reduce(add, map(count_in_word, range(self.n_minima * self.bits // 64)))

    def count_differing_rows(
        self, signature: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Compute ``count_differing`` within a task, on broadcastable NumPy signature arrays."""
        diff_bits = (signature ^ others).view(np.uint64)
        folded = reduce(
            or_, (diff_bits >> np.uint64(shift) for shift in range(self.bits))
        )
        return np.bitwise_count(folded & self._lowest_bits).sum(axis=-1)

    def sets(self, texts: list[bytes]) -> Columns:
        """Return each text's distinct shingle hashes as ``SHINGLE_SET_SCHEMA`` columns."""
        sets = self._shingle_sets(texts)
        offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
        }

    def sketches(self, texts: list[bytes]) -> Columns:
        """Return each text's sketch as ``SKETCH_SCHEMA`` columns.

        LSH bands hash the full MinHash values, while signatures store only their low bits.
        """
        sets = self._shingle_sets(texts)
        # Rehash each minimum first: a product's low bits don't depend on its factors' high bits.
        minima = mix(self._minima(sets), np.arange(self.n_minima))
        buckets = np.tile(np.arange(self.n_bands), (len(sets), 1))
        for row in range(self.band_rows):
            buckets = mix(buckets, minima[:, row :: self.band_rows])
        low_bits = (
            (minima % 2**self.bits)
            .astype(np.uint64)
            .reshape(len(sets), -1, 64 // self.bits)
        )
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": to_lists(packed.view(np.int64)),
            "buckets": to_lists(buckets.view(np.int64)),
        }

    @property
    def _lowest_bits(self) -> np.uint64:
        return np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))

    def _shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words = TokenizedTexts(texts, LOWERCASE_TABLE)
        shingle_hashes = reduce_sliding_windows(words.hashes, self.shingle_words, mix)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                sets.append(
                    reduce_sliding_windows(
                        words.hashes[start : start + count], count, mix
                    )
                )
            else:
                sorted_hashes = np.sort(
                    shingle_hashes[start : start + count - self.shingle_words + 1]
                )
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of MinHash values per set, using odd multipliers as permutations."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            np.random.default_rng(self.seed).integers(2**32, size=self.n_minima) | 1
        )
        minima = np.zeros((len(sets), self.n_minima), np.uint32)
        permuted = np.empty_like(values)
        for index, multiplier in enumerate(multipliers.astype(np.uint32)):
            np.multiply(values, multiplier, out=permuted)
            minima[non_empty, index] = np.minimum.reduceat(permuted, starts)
        return minima
