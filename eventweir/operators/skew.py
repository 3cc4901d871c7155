"""Hot key detection and skew-aware joins.

A key is hot if it has more rows than a slice, a small fraction of the average shuffle partition.
Hot keys are estimated from a bounded sample, as in Spark's range partitioner. The estimate only
affects partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from eventweir.functions.columns import alias_columns, zero_if_null
from eventweir.operators.frames import create_small_dataframe
from eventweir.session import get_parallelism
from eventweir.sources.scratch import materialize_with_count, materialize_with_metrics

# Spark session config keys and their defaults.
MIN_SLICE_ROWS = "spark.eventweir.minSliceRows"
MAX_BROADCAST_BYTES = "spark.eventweir.maxBroadcastBytes"
_DEFAULTS = {MIN_SLICE_ROWS: 5_000, MAX_BROADCAST_BYTES: 100_000_000}

MAX_SLICES = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
# Broadcast memory overhead: one hash table entry per row and one fixed-width slot per value.
_ENTRY_BYTES, _SLOT_BYTES = 16, 8


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column | int:
    """Return an upper bound on a value's size in memory: an int for fixed-width types, else a Column."""
    if isinstance(dtype, StructType):
        return _SLOT_BYTES + sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(dtype.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(dtype.valueType)
        )
    if isinstance(dtype, ArrayType):
        zero = lit(0).cast("bigint")
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return 3 * _SLOT_BYTES + zero_if_null(element_bytes)
    if isinstance(dtype, StringType | BinaryType):
        return 2 * _SLOT_BYTES + zero_if_null(octet_length(value)).cast("bigint")
    return 3 * _SLOT_BYTES if isinstance(dtype, DecimalType) else _SLOT_BYTES


def _check_broadcastable(
    df: DataFrame, row_count: int | None
) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it fits within the broadcast threshold.

    Unless `row_count` is given and the schema is fixed-width, the DataFrame is materialized and its
    size is measured in the same pass.
    """
    row_bytes = _ENTRY_BYTES + sum(
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    )
    if isinstance(row_bytes, int) and row_count is not None:
        total_bytes = row_count * row_bytes
    else:
        df, metrics = materialize_with_metrics(
            df, size=zero_if_null(F.sum(lit(row_bytes)))
        )
        total_bytes = metrics["size"]
    return df, total_bytes <= _get_int_conf(df, MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` fits within the threshold. `row_count` may be an upper bound."""
    df, can_broadcast = _check_broadcastable(df, row_count)
    return broadcast(df) if can_broadcast else df


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _sample(df: DataFrame, row_count: int | None) -> DataFrame | None:
    """Sample about `_SAMPLES_PER_SLICE` rows per slice, or return None if all rows fit in one slice."""
    row_count = df.count() if row_count is None else row_count
    slice_count = min(
        get_parallelism(df.sparkSession) * _SLICES_PER_PARTITION, MAX_SLICES
    )
    rows_per_slice = max(row_count / slice_count, _get_int_conf(df, MIN_SLICE_ROWS))
    if row_count <= rows_per_slice:
        return None
    return df.sample(
        withReplacement=True, fraction=_SAMPLES_PER_SLICE / rows_per_slice, seed=0
    )


def compute_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column],
    row_count: int | None = None,
) -> list[tuple]:
    """Return sorted (key hash, *sort_keys) boundaries that split each hot key into similar-sized slices.

    There is roughly one boundary per slice, so the result size is bounded by `MAX_SLICES`.
    """
    sample = _sample(df, row_count)
    if sample is None:
        return []
    key_window = Window.partitionBy(key_hash(keys)).orderBy(*sort_keys)
    numbered = sample.select(
        key_hash(keys), *sort_keys, row_number().over(key_window).alias("_n")
    )
    is_boundary = col("_n") % _SAMPLES_PER_SLICE == 0
    return sorted(
        {
            tuple(boundary)
            for boundary in numbered.filter(is_boundary).drop("_n").collect()
        }
    )


def _estimate_hot_key_slices(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> dict[int, int]:
    sample = _sample(df, row_count)
    if sample is None:
        return {}
    slice_count = ceil(count("*") / _SAMPLES_PER_SLICE).alias("slices")
    return dict(
        sample.groupBy(key_hash(keys)).agg(slice_count).filter("slices > 1").collect()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fact_count: int | None = None,
    lookup_count: int | None = None,
) -> DataFrame:
    """Inner or left join a potentially skewed fact table to a narrow lookup table.

    The lookup is broadcast if its measured size allows. Otherwise, fact rows with hot keys are
    salted and only the matching lookup rows are replicated. Pass row counts or upper bounds when
    known, since an input is materialized whenever it has to be counted or measured.
    """
    lookup, can_broadcast = _check_broadcastable(lookup, lookup_count)
    if can_broadcast:
        return facts.join(broadcast(lookup), list(keys), how)
    if fact_count is None:
        facts, fact_count = materialize_with_count(facts)
    slices = _estimate_hot_key_slices(facts, keys, fact_count)
    if not slices:
        return facts.join(lookup, list(keys), how)
    # There is at most one hot key per slice, so this broadcast is bounded by `MAX_SLICES`.
    hot_keys = broadcast(
        create_small_dataframe(
            facts.sparkSession, slices.items(), "_hot_hash bigint, _salts int"
        )
    )
    salt_count = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash(keys) == col("_hot_hash"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable on retry.
    hashable_columns = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted_facts = with_salt(
        facts, pmod(xxhash64(*hashable_columns, spark_partition_id()), salt_count)
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row using a skew-aware join instead of a window. Keys must be non-null."""
    df, row_count = materialize_with_count(df)
    aggregated = df.groupBy(*keys).agg(*alias_columns(**aggregates))
    return join_lookup(
        df, aggregated, keys, fact_count=row_count, lookup_count=row_count
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Semi-join a large table to the keys in `keys_df`.

    If the key hashes are small enough to broadcast, they prefilter the table during the scan so
    that only likely matches are shuffled.
    """
    hashes, can_broadcast = _check_broadcastable(
        keys_df.select(key_hash(keys).alias("_wanted_hash")), key_count
    )
    if can_broadcast:
        df = df.join(
            broadcast(hashes), key_hash(keys) == col("_wanted_hash"), "left_semi"
        )
    return df.join(keys_df.select(*keys), list(keys), "left_semi")


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `df.distinct()`, optimized for wide tables that are cheap to rescan.

    A row with a unique key cannot have duplicates. If the hashes of the repeated keys can be
    broadcast, only their rows are shuffled and compared.
    """
    key_counts = df.groupBy(key_hash(keys).alias("_repeated_hash")).count()
    hashes, can_broadcast = _check_broadcastable(
        key_counts.filter("count > 1").drop("count"), None
    )
    if not can_broadcast:
        return df.distinct()
    hashes = broadcast(hashes)
    is_repeated = key_hash(keys) == col("_repeated_hash")
    return df.join(hashes, is_repeated, "left_anti").union(
        df.join(hashes, is_repeated, "left_semi").distinct()
    )
