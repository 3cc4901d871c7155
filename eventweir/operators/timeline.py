"""Skew-aware ordered window functions.

A regular window sorts all rows of a key in one task. A `Timeline` splits each hot key into slices of
consecutive rows and evaluates the window per slice. The state that a slice needs from earlier
slices, one summary row or a few trailing rows, is computed separately and carried over. Other keys
are not split and incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from eventweir.domains import to_struct_type
from eventweir.functions.columns import (
    ColumnOrName,
    to_column,
    nested_literal,
    zero_if_null,
)
from eventweir.operators.skew import compute_slice_boundaries, key_hash
from eventweir.session import get_parallelism
from eventweir.sources.scratch import materialize_with_count

SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be computed from partial results.

    `aggregate` reduces both raw values and partial results. `combine` merges the result from earlier
    slices with the result from the current slice.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum that treats nulls as 0."""
    return RunningAggregate(
        zero_if_null(value), F.sum, lambda acc, x: coalesce(acc + x, acc, x)
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of rows matching `condition`, or the 1-based row number if omitted."""
    return running_sum(lit(1) if condition is None else when(condition, 1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(to_column(value), F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(to_column(value), F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. Create instances with `Timeline.of`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column | None
    slices: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        like: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline, splitting hot keys into slices.

        The `order` columns must be non-null integers, strings or timestamps.

        Computing the split points takes extra passes, so `df` is materialized first. To avoid that,
        pass `like`: a DataFrame that is cheap to scan and has roughly the same keys and order
        values, such as the source table before deduplication.
        """
        row_count = None
        if like is None:
            df, row_count = materialize_with_count(df)
        dtypes = dict(df.dtypes)
        sort_keys = [_to_sort_key(name, dtypes[name]) for name in order]
        splits = compute_slice_boundaries(
            df if like is None else like, keys, sort_keys, row_count
        )
        if not splits:
            return cls(df, keys, order, None)
        is_hot = key_hash(keys).isin(sorted({split[0] for split in splits}))
        return cls(
            _with_slice(df, [key_hash(keys), *sort_keys], is_hot, splits),
            keys,
            order,
            is_hot,
            len(splits) + 1,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    def without_ties(self) -> Timeline:
        """Deduplicate on the key and order columns. A subsequent window needs no additional shuffle."""
        return replace(
            self,
            sliced=self.sliced.repartition(*self._parts).dropDuplicates(
                [*self._parts, *self.order]
            ),
        )

    def running(self, **measures: RunningAggregate) -> Timeline:
        """Add cumulative aggregates per key, up to and including the current row."""
        return self._accumulated(measures, Window.currentRow)

    def preceding(self, **measures: RunningAggregate) -> Timeline:
        """Add cumulative aggregates per key, excluding the current row."""
        return self._accumulated(measures, -1)

    def previous(self, **values: ColumnOrName) -> Timeline:
        """Add lag columns with the previous row's values, or null for the first row of each key."""
        value_struct = struct(
            *[to_column(value).alias(name) for name, value in values.items()]
        )
        df = self.sliced.withColumn(
            "_previous", lag(value_struct).over(self._within_slice)
        )
        previous = col("_previous")
        if self.is_hot is not None:
            prev_slice_last = lag("_last").over(self._across_slices)
            df = self._with_handover(
                df,
                [max_by(value_struct, struct(*self.order)).alias("_last")],
                [prev_slice_last[name].alias(name) for name in values],
            )
            previous = coalesce("_previous", "_handover")
        df = df.withColumns({name: previous[name] for name in values})
        return replace(self, sliced=df.drop("_previous", "_handover"))

    def trailing(self, window_size: int, **aggregates: Column) -> Timeline:
        """Add rolling aggregates over up to `window_size` preceding rows, excluding the current row."""
        df = self.sliced.withColumn("_is_own", lit(True))
        if self.is_hot is not None:
            df = df.unionByName(
                self._lent_rows(window_size).withColumn("_is_own", lit(False))
            )
        trailing_window = self._within_slice.rowsBetween(-window_size, -1)
        df = df.withColumns(
            {name: value.over(trailing_window) for name, value in aggregates.items()}
        )
        return replace(self, sliced=df.filter("_is_own").drop("_is_own"))

    def _accumulated(
        self, measures: dict[str, RunningAggregate], frame_end: int
    ) -> Timeline:
        cumulative_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        df = self.sliced.withColumns(
            {
                name: m.aggregate(m.value).over(cumulative_window)
                for name, m in measures.items()
            }
        )
        if self.is_hot is None:
            return replace(self, sliced=df)
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._with_handover(
            df,
            [m.aggregate(m.value).alias(name) for name, m in measures.items()],
            [
                m.aggregate(col(n)).over(preceding_slices).alias(n)
                for n, m in measures.items()
            ],
        )
        combined = {
            n: m.combine(col("_handover")[n], col(n)) for n, m in measures.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop("_handover"))

    @property
    def _parts(self) -> Sequence[str]:
        return self.keys if self.is_hot is None else [*self.keys, SLICE]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _with_handover(
        self, df: DataFrame, slice_aggregates: list[Column], window_exprs: list[Column]
    ) -> DataFrame:
        """Add `_handover`, a struct of window expressions over the key's per-slice aggregates.

        There is one summary row per hot key slice, so the number of split points bounds the broadcast.
        """
        slice_key = struct(*self.keys, SLICE)
        carryover = (
            self.sliced.filter(self.is_hot)
            .groupBy(*self.keys, SLICE)
            .agg(*slice_aggregates)
            .select(slice_key.alias("_to"), struct(*window_exprs).alias("_handover"))
        )
        return df.join(broadcast(carryover), slice_key == col("_to"), "left").drop(
            "_to"
        )

    def _lent_rows(self, window_size: int) -> DataFrame:
        """Replicate the last rows of each slice into every later slice whose trailing window needs them."""
        descending_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(desc, self.order)
        )
        tail_rows = (
            self.sliced.filter(self.is_hot)
            .withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= window_size)
            .drop("_from_end")
        )
        lookahead_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*self.order)
            .rowsBetween(1, window_size)
        )
        return (
            tail_rows.withColumn("_last_slice", F.max(SLICE).over(lookahead_window))
            .filter(col("_last_slice") > col(SLICE))
            .withColumn(SLICE, explode(sequence(col(SLICE) + 1, "_last_slice")))
            .drop("_last_slice")
        )


def repartition_by_sampled_range(
    df: DataFrame, order: Sequence[str], like: DataFrame
) -> DataFrame:
    """Partition as `repartitionByRange` does, but sample the cheaper `like` to avoid computing `df` twice."""
    timeline = Timeline.of(df, [], order, like=like)
    if timeline.is_hot is None:
        return df.repartition(1)
    partition_count = min(timeline.slices, get_parallelism(df.sparkSession))
    partition_id = floor(col(SLICE) / timeline.slices * partition_count).cast("int")
    return timeline.sliced.repartitionById(partition_count, partition_id).drop(SLICE)


def _to_sort_key(name: str, data_type: str) -> Column:
    """Convert an order column to a string or bigint, which sort identically in Python and Spark."""
    if data_type == "timestamp":
        return unix_micros(name)
    if data_type in ("int", "bigint"):
        return col(name).cast("bigint")
    if data_type == "string":
        return col(name)
    raise TypeError(
        f"a timeline cannot be ordered by {name}, which is of type {data_type}"
    )


def _with_slice(
    df: DataFrame, sort_keys: Sequence[Column], is_hot: Column, splits: list[tuple]
) -> DataFrame:
    """Add `SLICE`: the number of sorted split points below the row's sort key, or 0 for non-hot keys.

    The binary search is unrolled into one projection per step to keep it in generated code. Each
    step determines one bit of the slice index and embeds only the split points it may compare against.
    """
    field_names = [f"_{index}" for index in range(len(sort_keys))]
    field_types = [
        "string" if isinstance(value, str) else "bigint" for value in splits[0]
    ]
    split_type = to_struct_type(dict(zip(field_names, field_types)))
    df = df.withColumns(
        {"_point": when(is_hot, struct(*sort_keys).cast(split_type)), SLICE: lit(0)}
    )
    for step in (1 << bit for bit in reversed(range(len(splits).bit_length()))):
        midpoints = [
            dict(zip(field_names, split)) for split in splits[step - 1 :: 2 * step]
        ]
        is_above_midpoint = get(
            nested_literal(midpoints, f"array<{split_type}>"), SLICE
        ) < col("_point")
        df = df.withColumn(
            SLICE, col(SLICE) * 2 + when(is_above_midpoint, 1).otherwise(0)
        )
    return df.drop("_point")
