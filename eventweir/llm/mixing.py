"""Mix data sources to target weights along a curriculum, using only DataFrame operations.

Training progress runs from 0 to 1, and a *schedule* defines each source's weight over that range.
The area under a source's weight curve determines its share of the total word count. The area up to
a given point, scaled to that share, is the source's cumulative demand. Each source's documents are
concatenated in a seeded random order, once per allowed epoch, and each copy is assigned the position
at which the cumulative demand reaches its midpoint. When sorted by position, every interval of the
output contains the sources in the scheduled proportions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from eventweir.functions.columns import (
    ColumnOrName,
    evaluate_once,
    to_column,
    nested_literal,
    alias_columns,
    zero_if_null,
)
from eventweir.llm.other_columns import PassthroughColumns
from eventweir.operators.skew import broadcast_if_small
from eventweir.session import get_parallelism
from eventweir.sources.scratch import materialize

_RANGES_PER_TASK = 4
_PLAN_COLUMNS = ("size", "source_size", "target", "positions")


@dataclass(frozen=True)
class MixSettings:
    """`volume` is the ratio of output to input words, and `max_epochs` caps the copies of each document."""

    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "the volume cannot be negative, and max_epochs is at least 1"
            )


def build_round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]], source_column: str = "source"
) -> DataFrame:
    """Build a schedule that assigns curves round-robin to sources, sorted by code point with nulls last.

    Each curve has two or more weights, evenly spaced from progress 0 to 1.
    """
    knots = [
        [{"progress": i / (len(curve) - 1), "weight": w} for i, w in enumerate(curve)]
        for curve in curves
    ]
    curve_index = (
        row_number().over(_all_sources_window().orderBy(asc_nulls_last("source"))) - 1
    ) % len(curves)
    sources = (
        docs.select(col(source_column).alias("source"))
        .distinct()
        .withColumn("turn", curve_index)
    )
    assigned_knots = nested_literal(
        knots, "array<array<struct<progress: double, weight: double>>>"
    )[col("turn")]
    return sources.select("source", inline(assigned_knots))


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: ColumnOrName,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size` and `positions`, along with the `source_size` and `target` of its source.

    `schedule` has the columns `source`, `progress` and `weight`. Weights are linearly interpolated
    between a source's rows and are 0 outside them; null and negative weights count as 0. Each source
    is capped at `max_epochs` epochs, and any excess is redistributed to the other sources by weight.
    `positions` holds the training progress at which each copy of the row is used. Documents are
    never split, so a source can miss its target by up to half a document.

    A null source is treated as a regular source. Rows with a null, zero or negative size get size 0
    and are not sampled, nor are rows from a source with no weight. Duplicate rows and null ids are
    mixed normally; only rows with the same source, id and size may swap positions between runs.
    """
    passthrough = PassthroughColumns(docs, *_PLAN_COLUMNS)
    doc_size = greatest(to_column(size).cast("bigint"), lit(0))
    df = docs.select(
        *alias_columns(
            source=col(source_column),
            id=col(id_column),
            size=doc_size,
            others=passthrough.packed,
        )
    )
    # Each source is ordered by the `draw` hash. Its leading bits split the source into ranges that
    # are summed in separate tasks, so the number of ranges does not affect the result.
    range_bits = (_RANGES_PER_TASK * get_parallelism(docs.sparkSession)).bit_length()
    df = df.withColumn("draw", xxhash64(lit(settings.seed), "id", "size"))
    df = df.withColumn("stretch", shiftright("draw", 64 - range_bits))

    range_sizes = materialize(
        df.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    )
    source_targets = _compute_source_targets(
        range_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
        schedule,
        settings,
    )
    preceding_ranges = _preceding_rows_window(
        Window.partitionBy("source").orderBy("stretch")
    )
    range_offsets = range_sizes.select(
        "source",
        "stretch",
        zero_if_null(F.sum("words").over(preceding_ranges)).alias("stretch_start"),
    )
    range_offsets = broadcast_if_small(_join_on_source(range_offsets, source_targets))

    preceding_docs = _preceding_rows_window(
        Window.partitionBy("source", "stretch").orderBy("draw", "id", "size")
    )
    with_offsets = _join_on_source(
        df.withColumn("offset", zero_if_null(F.sum("size").over(preceding_docs))),
        range_offsets,
        "stretch",
    )
    midpoint = col("stretch_start") + col("offset") + col("size") / 2
    epoch_midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(settings.max_epochs))
    )
    selected_midpoints = F.filter(
        epoch_midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected_midpoints,
        lambda offset: _progress_at(offset / col("target") * col("area")),
    )
    return with_offsets.withColumn("positions", positions).select(
        *passthrough.unpacked("others"), *_PLAN_COLUMNS
    )


def expand_to_training_order(
    plan: DataFrame, id_column: str = "doc_id", source_column: str = "source"
) -> DataFrame:
    """Explode a plan into one row per copy, with a zero-based `epoch`, globally sorted by `position`.

    Ties are broken by ascending source and then id, nulls last, so the order is deterministic.
    Once written, reading the output files in name order gives the curriculum order.
    """
    copies = plan.drop("epoch", "position").select(
        "*", posexplode("positions").alias("epoch", "position")
    )
    return copies.drop("positions").orderBy(
        "position", asc_nulls_last(source_column), asc_nulls_last(id_column)
    )


def _all_sources_window() -> WindowSpec:
    """Return a single-partition window. It is only applied to one row per source, never to documents."""
    return Window.partitionBy(lit(0))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _join_on_source(
    left: DataFrame, right: DataFrame, *extra_keys: str, how: str = "inner"
) -> DataFrame:
    right_aliases = {name: f"other_{name}" for name in ("source", *extra_keys)}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return the `area` under each source's weight curve and its linear `segments`, each with its preceding area."""
    knots = schedule.filter("progress is not null").select(
        "source",
        *alias_columns(
            start=col("progress").cast("double"), weight=greatest("weight", lit(0.0))
        ),
    )
    knot_window = Window.partitionBy("source").orderBy("start", "weight")
    length = lead("start").over(knot_window) - col("start")
    end_weight = lead("weight").over(knot_window)
    slope = try_divide(end_weight - col("weight"), length)
    area = length * (col("weight") + end_weight) / 2
    segments = knots.select("*", *alias_columns(slope=slope, area=area)).filter(
        "area > 0"
    )
    segments = segments.withColumn(
        "area_before",
        zero_if_null(F.sum("area").over(_preceding_rows_window(knot_window))),
    )
    sorted_segments = sort_array(
        collect_list(struct("area_before", "start", "weight", "slope"))
    )
    return segments.groupBy("source").agg(
        *alias_columns(
            area=F.max(col("area_before") + col("area")), segments=sorted_segments
        )
    )


def _compute_source_targets(
    source_sizes: DataFrame, schedule: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's `target` as its area times a common rate, limited to the source's cap.

    Sources reach their caps in order of their cap-to-area ratio. Capping a prefix of that order and
    allocating the remainder by area underestimates the rate unless exactly the right sources are
    capped, so the correct rate is the maximum over all prefixes.
    """
    sources = _join_on_source(
        source_sizes, _integrate_schedule(schedule), how="left"
    ).withColumn("area", zero_if_null("area"))
    cap = (col("source_size") * settings.max_epochs).cast("double")
    cap_ratio_window = _all_sources_window().orderBy(
        try_divide(cap, "area").asc_nulls_last(), "source"
    )
    remaining_budget = settings.volume * F.sum("source_size").over(
        _all_sources_window()
    ) - zero_if_null(F.sum(cap).over(_preceding_rows_window(cap_ratio_window)))
    rate = try_divide(
        remaining_budget,
        F.sum("area").over(cap_ratio_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    target = least(
        cap, col("area") * zero_if_null(F.max("rate").over(_all_sources_window()))
    )
    return sources.withColumn("rate", rate).withColumn("target", target).drop("rate")


def _progress_at(area: Column) -> Column:
    """Return the progress at which the area under the row's `segments` reaches `area`, which must be positive."""

    def solve_in_segment(segment: Column) -> Column:
        remaining_area = area - segment["area_before"]
        weight = segment["weight"]
        # This form of the solution to `weight x + slope x^2 / 2 = remaining_area` also holds for a slope of 0.
        root = sqrt(
            greatest(weight * weight + 2 * segment["slope"] * remaining_area, lit(0.0))
        )
        return segment["start"] + 2 * remaining_area / (weight + root)

    return evaluate_once(
        element_at(
            F.filter("segments", lambda segment: segment["area_before"] < area), -1
        ),
        solve_in_segment,
    )
