"""Helpers for reading, writing and comparing small tables without Spark."""

import datetime
import json
import math
import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventweir.domains import ORDER
from eventweir.jobs import load_sql_definition
from eventweir.operators.skew import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from eventweir.sources.archives import SCHEMAS
from tests.plain_json import faults

CATALOGS = ("contract_fields", "metric_catalog", "platform_catalog")
APPENDABLE_TABLES = [table for table in SCHEMAS if table not in CATALOGS]

# Forces the large-data code paths on small inputs: key slicing, salting and no broadcast joins.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS: 1,
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def parse_utc(text):
    """Parse a timezone-naive ISO timestamp as UTC."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_record(offset, record_time, value, topic=ORDER.topic):
    position = {"topic": topic, "partition_no": 0, "record_offset": offset}
    return {**position, "record_time": parse_utc(record_time), "record_value": value}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, conf):
    previous_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_distinct_events(data_dir, table):
    return list({row["event_id"]: row for row in read_rows(data_dir, table)}.values())


def rules_by_path(rows, topic):
    return {row["field_path"]: row for row in rows if row["topic"] == topic}


def example(data_dir, domain):
    """Return a valid sample record with no empty arrays."""
    rules = rules_by_path(read_rows(data_dir, "contract_fields"), domain.topic)
    payloads = [r["record_value"] for r in read_rows(data_dir, "topic_records")]
    records = (
        json.loads(payload) for payload in payloads if not faults(payload, rules)
    )
    return next(
        r for r in records if list(r) == list(domain.layout) and [] not in r.values()
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def query_duckdb(data_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table().to_pylist()


class DataFolder:
    """A data directory seeded with the sample catalogs. Tests populate the other tables one file at a time."""

    def __init__(self, path, sample_dir):
        self.path = str(path)
        self._sample = sample_dir
        self._files = 0
        Path(path).mkdir()
        for table in SCHEMAS:
            if table in CATALOGS:
                shutil.copyfile(
                    f"{sample_dir}/{table}.parquet", f"{path}/{table}.parquet"
                )
            else:
                Path(path, f"{table}.parquet").mkdir()
                self.add(table, [])

    def add(self, table, rows):
        """Append a Parquet file to the table. Streams read the files in the order they were added."""
        self._files += 1
        file = Path(self.path, f"part-{self._files:04d}.parquet")
        schema = pq.read_schema(f"{self._sample}/{table}.parquet")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
        os.utime(file, (1_000_000_000 + self._files,) * 2)
        file.rename(Path(self.path, f"{table}.parquet", file.name))
        return self


def _normalise_value(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows, unsortable_columns):
    rows = [
        {name: _normalise_value(value) for name, value in row.items()} for row in rows
    ]

    def sort_key(row):
        values = [
            value for name, value in row.items() if name not in unsortable_columns
        ]
        return [
            (value is not None, value if value is not None else 0) for value in values
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows and columns match, ignoring row order and comparing floats with a small tolerance."""
    assert len(actual) == len(expected)
    unsortable_types = (float, list, dict)
    unsortable_columns = {
        n
        for row in (*actual, *expected)
        for n, v in row.items()
        if isinstance(v, unsortable_types)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, unsortable_columns), _sort_rows(expected, unsortable_columns)
    ):
        assert list(actual_row) == list(expected_row)
        differences = {
            n: (actual_row[n], expected_row[n])
            for n in actual_row
            if not _values_match(actual_row[n], expected_row[n])
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"


def assert_matches_sql(result, job, data_dir):
    assert_same_rows(
        collect_rows(result), query_duckdb(data_dir, load_sql_definition(job))
    )
