"""The reads and writes of a small batch scale with the batch size, not with the stored history."""

import datetime
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventweir.domains import DOMAINS, TELEMETRY
from eventweir.jobs import get_all_jobs
from eventweir.operators.folds import read_current_rows
from eventweir.operators.frames import create_small_dataframe
from eventweir.operators.maintenance import compact
from eventweir.operators.time_spans import read_time_spans
from eventweir.sources.tables import Table
from eventweir.sources.warehouse import Warehouse
from tests.helpers import (
    DataFolder,
    assert_matches_sql,
    assert_same_rows,
    parse_utc,
    get_executed_plan,
    read_rows,
    collect_rows,
)

JOBS = get_all_jobs()
TIMESTAMP_COLUMNS = {"topic_records": "record_time"} | {
    domain.archive: "ingestion_time" for domain in DOMAINS
}


@contextmanager
def counting_rows_read(spark):
    """Yield a list that, on exit, holds the number of rows read by Spark tasks inside the block."""
    context, counts = spark.sparkContext._jsc.sc(), []

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    spark.range(1).collect()
    baseline_stage_id = next(iter_stages()).stageId()
    yield counts
    counts.append(0)
    for stage in iter_stages():
        if stage.stageId() <= baseline_stage_id:
            break
        counts[0] += stage.inputRecords()


def backdate_row(row, years):
    """Return a copy of the row with a new ID and its timestamps shifted back by `years`."""
    shifted = {
        k: v.replace(year=v.year - years) if isinstance(v, datetime.datetime) else v
        for k, v in row.items()
    }
    if "event_id" in row:
        return {**shifted, "event_id": f"{years}{row['event_id']}"}
    value = (
        (row["record_value"] or "")
        .replace('"2025-', f'"{2025 - years}-')
        .replace('"event_id":"', f'"event_id":"{years}')
    )
    return {
        **shifted,
        "record_offset": -years * 10**12 - row["record_offset"],
        "record_value": value if f'_id":"{years}' in value else "",
    }


@pytest.mark.parametrize(
    "name", ["layers_end_to_end", "silver_user_sessions", "order_payment_stream_join"]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, small, tmp_path, settings, name
):
    recent_rows = {
        table: sorted(read_rows(small, table), key=lambda row: row[ts_col])[-300:]
        for table, ts_col in TIMESTAMP_COLUMNS.items()
    }

    def measure_rows_read(history_scale):
        folder = DataFolder(tmp_path / f"data{history_scale}", small)
        job_settings = replace(
            settings,
            warehouse=f"{settings.warehouse}{history_scale}",
            max_files_per_batch=9,
        )
        for table, rows in recent_rows.items():
            folder.add(
                table,
                rows[:-40]
                + [
                    backdate_row(row, n)
                    for n in range(1, history_scale)
                    for row in rows[:-40]
                ],
            )
        JOBS[name](spark, folder.path, job_settings)
        for table, rows in recent_rows.items():
            # Redeliver ten events, except in the topic log, where offsets cannot repeat.
            folder.add(table, rows[-40:] if table == "topic_records" else rows[-50:])
        with counting_rows_read(spark) as counts:
            result = JOBS[name](spark, folder.path, job_settings)
        assert_matches_sql(result, JOBS[name], folder.path)
        return counts[0]

    assert 0 < measure_rows_read(10) <= 1.1 * measure_rows_read(1)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("gold_device_telemetry_metrics", "gold/gold_device_telemetry_metrics"),
        ("device_state_stream", "silver/silver_device_state"),
    ],
)
def test_incremental_batches_write_only_changed_rows(
    spark, small, data, settings, name, table
):
    def count_rows_written():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(settings.warehouse).rglob("*.parquet")
        )

    readings = sorted(
        read_rows(small, TELEMETRY.archive), key=lambda row: row["ingestion_time"]
    )
    JOBS[name](spark, data.add(TELEMETRY.archive, readings[:-160]).path, settings)
    initial_count = count_rows_written()
    for start in range(len(readings) - 160, len(readings), 10):
        data.add(TELEMETRY.archive, readings[start : start + 10])
    assert_matches_sql(JOBS[name](spark, data.path, settings), JOBS[name], small)
    assert 16 <= count_rows_written() - initial_count <= 160

    output_table = Warehouse(spark, settings.warehouse).table(*table.split("/"))
    current_rows = collect_rows(read_current_rows(output_table))
    uncompacted_count = output_table.read().count()
    compact(output_table)
    assert_same_rows(collect_rows(read_current_rows(output_table)), current_rows)
    assert len(current_rows) <= output_table.read().count() < uncompacted_count


def test_read_time_spans_limits_scan_to_batch_time_ranges(spark, tmp_path):
    instants = [
        parse_utc("2025-03-01") + datetime.timedelta(minutes=20 * n) for n in range(720)
    ]
    table = Table(spark, str(tmp_path / "table"), "day")
    table.append(
        create_small_dataframe(
            spark,
            [(instant, instant.date()) for instant in instants],
            "time timestamp, day date",
        )
    )

    def read_spans(spans):
        return read_time_spans(
            table,
            "time",
            create_small_dataframe(spark, spans, "first timestamp, last timestamp"),
        )

    few_spans_df = read_spans(
        [
            (instants[70], instants[73]),
            (instants[72], instants[74]),
            (instants[700],) * 2,
            (None, None),
        ]
    )
    assert sorted(row["time"] for row in collect_rows(few_spans_df)) == [
        *instants[70:75],
        instants[700],
    ]
    assert len(
        few_spans_df.inputFiles()
    ) == 3 and "PushedFilters: [Or(" in get_executed_plan(few_spans_df)
    many_spans_times = {
        row["time"]
        for row in collect_rows(
            read_spans(
                [(instant, instant) for instant in instants[:300:3] + instants[-1:]]
            )
        )
    }
    assert (
        {*instants[:300:3], instants[-1]}
        <= many_spans_times
        <= {*instants[:300], instants[-1]}
    )
    assert read_spans([]).count() == 0
