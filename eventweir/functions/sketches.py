"""Mergeable, bounded-size sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

from eventweir.functions.columns import ColumnOrName

# 2^14 registers take at most 16 KiB and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate into a HyperLogLog sketch. Values are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64(value), _HLL_LG_CONFIG_K)
