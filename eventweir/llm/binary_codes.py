"""Binary quantization of vectors and Hamming radius search.

The codes come from a learned rotation (Gong and Lazebnik, "Iterative Quantization", 2011). A code is
split into substrings, each indexed in its own hash table. Two codes within a radius r
differ by at most r / m bits in at least one of m substrings, so probing each table to that radius finds
every match (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
`BucketRouter` applies this to buckets across the cluster, and `MultiIndex` within a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    flatten,
    shiftrightunsigned,
    transform,
    zip_with,
)

from eventweir.functions.columns import nested_literal
from eventweir.llm.ragged import lengths_to_offsets, concat_ranges

_MAX_BITS, _MAX_WIDTH = 64, 20
_ROTATION_STEPS = 30
# Capped because the probe masks are embedded in the query plan as a literal.
_MAX_PROBES = 20_000


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes vectors as binary codes. Bit n indicates the side of the hyperplane through `centre` with normal `rotation[:, n]`."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> BinaryQuantizer:
        """Fit by iterative quantization (ITQ): rotate the principal axes to minimise quantization error."""
        centre = sample.mean(axis=0)
        centred = (sample - centre) / (np.abs(sample - centre).max() or 1)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_BITS:]
        projected, bits = centred @ axes, axes.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, bits))
        ).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vt
        return cls(centre, axes @ rotation)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        code_bits = (vectors - self.centre) @ self.rotation > 0
        return code_bits @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))


class MultiIndex:
    """In-memory index with one hash table per substring. Substring widths target about one code per bucket."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self.codes = codes
        num_tables = math.ceil(
            bits / min(max(math.log2(len(codes) + 1), 8), _MAX_WIDTH)
        )
        widths = [(bits + n) // num_tables for n in range(num_tables)]
        self._tables = []
        for shift, width in zip(lengths_to_offsets(widths).tolist(), widths):
            keys = (codes >> shift & (1 << width) - 1).astype(np.int32)
            sizes = np.bincount(keys, minlength=1 << width)
            self._tables.append(
                (shift, width, np.argsort(keys), lengths_to_offsets(sizes), sizes)
            )

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance `radius` of `code`, inclusive."""
        is_candidate = np.zeros(len(self.codes), bool)
        for n, (shift, width, positions, starts, sizes) in enumerate(self._tables):
            # A code outside every per-table radius is also outside the overall radius, so no match is missed.
            keys = _bit_flip_masks(width, (radius - n) // len(self._tables)) ^ (
                int(code) >> shift & (1 << width) - 1
            )
            is_candidate[positions[concat_ranges(starts[keys], sizes[keys])]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[np.bitwise_count(self.codes[candidates] ^ code) <= radius]


@dataclass(frozen=True)
class BucketRouter:
    """Routes by the `code` column so that each query shares a `bucket` with every row within `radius`.

    Each row is assigned to one bucket in each of the `tables`, keyed by a substring of `width` bits.
    A width of 0 gives a single bucket, so every query is compared with every row.
    """

    radius: int
    tables: int = 1
    width: int = 0

    @classmethod
    def choices(cls, radius: int, bits: int) -> list[BucketRouter]:
        """Return candidate routers for codes of the given bit length. They differ only in cost."""
        widths = range(1, min(bits, _MAX_WIDTH) + 1)
        routers = [
            cls(radius, tables, width)
            for width in widths
            for tables in range(1, bits // width + 1)
        ]
        return [
            cls(radius),
            *(router for router in routers if router.probe_count <= _MAX_PROBES),
        ]

    @property
    def bucket_count(self) -> int:
        return self.tables << self.width

    @property
    def probe_count(self) -> int:
        """Number of buckets probed per query."""
        return sum(
            math.comb(self.width, distance)
            for table_radius in self._shares
            for distance in range(table_radius + 1)
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per hash table, adding its `bucket` in that table."""
        return df.withColumn("bucket", explode(self._homes))

    def send(self, queries: DataFrame) -> DataFrame:
        """Replicate each query once per bucket that it must probe."""
        masks_by_table = nested_literal(
            [
                _bit_flip_masks(self.width, table_radius).tolist()
                for table_radius in self._shares
            ],
            "array<array<bigint>>",
        )
        probes = zip_with(
            self._homes,
            masks_by_table,
            lambda bucket, masks: transform(
                masks, lambda mask: bucket.bitwiseXOR(mask)
            ),
        )
        return queries.withColumn("bucket", explode(flatten(probes)))

    def first_meet_in(self, bucket: int, code_xors: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs in `bucket` that collide in no earlier table, given the XOR of their codes."""
        is_first_collision = np.ones(len(code_xors), bool)
        for table, table_radius in enumerate(self._shares[: bucket >> self.width]):
            is_first_collision &= (
                np.bitwise_count(
                    code_xors >> table * self.width & (1 << self.width) - 1
                )
                > table_radius
            )
        return is_first_collision

    @property
    def _shares(self) -> list[int]:
        return [(self.radius - table) // self.tables for table in range(self.tables)]

    @property
    def _homes(self) -> Column:
        buckets_per_table = 1 << self.width
        substrings = (
            shiftrightunsigned("code", n * self.width).bitwiseAND(buckets_per_table - 1)
            for n in range(self.tables)
        )
        return array(
            *(
                substring + table * buckets_per_table
                for table, substring in enumerate(substrings)
            )
        )


@cache
def _bit_flip_masks(width: int, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= radius)
