"""Tests for the CLI, settings validation and ad hoc SQL queries."""

import json

import pyarrow.parquet as pq
import pytest

from eventweir.cli import build_parser, main
from eventweir.jobs import get_all_jobs
from eventweir.plans.reporting.analyst_sql import adhoc_sql_queries
from eventweir.settings import DateRange, ProducerSettings, Settings
from eventweir.sources.tables import Table
from eventweir.streaming.entities import silver_user_sessions
from eventweir.validation.json_schema import contract_fields
from tests.helpers import (
    assert_matches_sql,
    get_executed_plan,
    read_rows,
    rules_by_path,
)
from tests.plain_json import faults

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Settings, {"trigger_seconds": 0}),
        (Settings, {"retries": -1}),
        (Settings, {"order_topic": " "}),
        (Settings, {"order_topic": "same", "payment_topic": "same"}),
        (Settings, {"start_time": "yesterday"}),
        (Settings, {"start_time": "2025-04-01", "start_offsets": {}}),
        (Settings, {"added_members": "region"}),
        (DateRange, {"first_date": "2025-04-02", "last_date": "2025-04-01"}),
        (ProducerSettings, {"schema_version": 0}),
        (ProducerSettings, {"source_system": ""}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


def test_every_job_has_a_command_with_help(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(tiny, tmp_path):
    assert (
        main(
            ["sql_top_merchants", tiny, "--top", "1", "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert set(pq.read_table(tmp_path / "out")["merchant_rank"].to_pylist()) == {1}


def test_invalid_settings_and_failed_runs_exit_nonzero(tiny, tmp_path):
    assert main(["publish_outbox_events", tiny, "--partitions", "0"]) == 1
    assert main(["publish_outbox_events", str(tmp_path / "nowhere")]) == 1
    assert main(["compact-table", str(tmp_path / "nowhere")]) == 1


def test_warehouse_tables_support_query_and_maintenance_commands(
    spark, tiny, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["bronze_ingest_stream", tiny, *warehouse_args, "--show", "0"]) == 0
    statement = "SELECT concat('rows=', count(*)) FROM bronze_orders_events WHERE partition_no = :n"
    assert (
        main(
            [
                "adhoc_sql_queries",
                tiny,
                *warehouse_args,
                "--statement",
                statement,
                "--parameters",
                '{"n": 1}',
            ]
        )
        == 0
    )
    topic_partitions = [
        (row["topic"], row["partition_no"]) for row in read_rows(tiny, "topic_records")
    ]
    assert (
        f"rows={topic_partitions.count(('events.orders.v1', 1))}|"
        in capsys.readouterr().out
    )

    table_path = str(tmp_path / "bronze" / "bronze_orders_events")
    folders = Table(spark, table_path).folders()
    assert main(["compact-table", table_path]) == 0
    assert main(["expire-table", table_path, "--through", "2030-01-01"]) == 0
    assert main(["unused-folders", table_path, "--keep-versions", "1"]) == 0
    unused_paths = [
        *[f"{table_path}/data/{folder}" for folder in folders],
        f"{table_path}/versions/1.json",
    ]
    assert capsys.readouterr().out.split() == unused_paths


def test_query_parameters_prevent_sql_injection(spark, tiny):
    statement = "SELECT * FROM silver_orders WHERE region = :region"
    assert (
        adhoc_sql_queries(
            spark, tiny, statement=statement, parameters={"region": "south"}
        ).count()
        > 0
    )
    assert (
        adhoc_sql_queries(
            spark, tiny, statement=statement, parameters={"region": "' OR ''='"}
        ).count()
        == 0
    )


def test_views_prune_unused_columns(spark, tiny):
    plan = get_executed_plan(
        adhoc_sql_queries(spark, tiny, statement="SELECT region FROM current_orders")
    )
    assert "items" not in plan and "Partial" in plan


def test_views_push_down_date_filters(spark, tiny):
    date_range_df = adhoc_sql_queries(
        spark,
        tiny,
        dates=DateRange("2025-03-18", "2025-03-18"),
        statement="FROM silver_orders",
    )
    statement = "SELECT * FROM silver_orders WHERE event_time >= '2025-03-18' AND event_time < '2025-03-19'"
    for filtered_df in (
        date_range_df,
        adhoc_sql_queries(spark, tiny, statement=statement),
    ):
        assert "GreaterThanOrEqual(event_time,2025-03-18" in get_executed_plan(
            filtered_df
        )
    plan = get_executed_plan(
        adhoc_sql_queries(
            spark,
            tiny,
            statement="SELECT * FROM silver_orders WHERE event_date = '2025-03-18'",
        )
    )
    assert plan.rindex("Exchange") < plan.index("2025-03-18")


def test_bronze_falls_back_to_view_when_not_materialized(spark, tiny):
    orders = [
        row
        for row in read_rows(tiny, "topic_records")
        if row["topic"] == "events.orders.v1"
    ]
    assert adhoc_sql_queries(
        spark, tiny, statement="FROM bronze_orders_events"
    ).count() == len(orders)


def test_input_over_limit_raises_instead_of_truncating(spark, tiny):
    with pytest.raises(ValueError, match="max_contract_fields"):
        get_all_jobs()["contract_violations"](
            spark, tiny, Settings(max_contract_fields=100)
        )
    with pytest.raises(ValueError, match="max_metrics"):
        get_all_jobs()["device_outlier_model"](spark, tiny, max_metrics=3)


def test_sessions_fall_back_to_view_when_not_materialized(spark, odd):
    statement = (
        "SELECT * EXCEPT (first_event, last_event, last_date) FROM silver_user_sessions"
    )
    assert_matches_sql(
        adhoc_sql_queries(spark, odd, statement=statement), silver_user_sessions, odd
    )


def test_contracts_are_imported_from_json_schema(spark, tmp_path):
    line_schema = {
        "type": "object",
        "additionalProperties": False,
        "required": ["units"],
    }
    line_schema["properties"] = {
        "units": {"type": "integer", "minimum": 1, "maximum": 9}
    }
    properties = {
        "size": {
            "type": ["string", "null"],
            "enum": ["S", "L", None],
            "description": "how big",
        },
        "lines": {"type": "array", "items": line_schema},
        "extras": {
            "type": "object",
            "additionalProperties": {"type": "string", "maxLength": 3},
        },
    }
    schema_path = tmp_path / "parcels.json"
    schema_path.write_text(
        json.dumps(
            {
                "additionalProperties": False,
                "required": ["size"],
                "properties": properties,
            }
        )
    )
    assert main(["import-contracts", str(tmp_path), f"parcels={schema_path}"]) == 0
    rules = rules_by_path(read_rows(tmp_path, "contract_fields"), "parcels")
    assert (
        faults('{"size": null, "lines": [{"units": 9}], "extras": {"a": "abc"}}', rules)
        == []
    )
    assert faults('{"lines": [{"units": 0}, {}], "extras": {"a": "abcd"}}', rules) == [
        ("extras.a", "length"),
        ("lines[0].units", "range"),
        ("lines[1].units", "required"),
        ("size", "required"),
    ]


@pytest.mark.parametrize(
    "member", [{"oneOf": []}, {"pattern": "[a-z]"}, {"items": {"properties": {}}}]
)
def test_rejects_schemas_with_unsupported_constraints(spark, member):
    with pytest.raises(ValueError, match="cannot enforce"):
        contract_fields(
            spark,
            {"parcels": {"additionalProperties": False, "properties": {"a": member}}},
        )
