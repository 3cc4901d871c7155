"""Test the error bounds of approximate jobs on inputs too large for their sketches to represent exactly."""

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest

from eventweir.domains import ACTIVITY, TELEMETRY
from eventweir.plans.audience.campaigns import campaign_reach_approx
from eventweir.plans.devices.health import PERCENTILES, telemetry_percentiles_approx
from eventweir.plans.monitoring.brokers import hot_keys_approx
from eventweir.streaming.live import active_users_approx_stream
from tests.helpers import parse_utc, read_distinct_events, collect_rows


@pytest.fixture
def visits(data):
    """Write two files of visits by many users on a few scattered dates, including one with an empty user ID."""
    rng = random.Random(9)
    rows = [
        {
            "user_id": f"user{rng.randrange(50_000)}",
            "event_time": parse_utc("2025-03-01")
            + datetime.timedelta(rng.choice([0, 1, 7, 20]), seconds),
            "region": "south",
            "campaign_id": rng.choice(["big"] * 30 + ["small", "", None]),
        }
        for seconds in range(80_000)
    ]
    rows.append(
        {
            "user_id": "",
            "event_time": parse_utc("2025-03-01"),
            "region": "north",
            "campaign_id": "lone",
        }
    )
    data.add(ACTIVITY.archive, rows[::2]).add(ACTIVITY.archive, rows[1::2] + rows[:100])
    return rows


def assert_close(estimate, visits):
    exact = len({visit["user_id"] for visit in visits})
    assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def group_by_key(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def test_active_users(spark, data, visits, settings):
    groups = group_by_key(
        visits, lambda visit: (visit["event_time"].date(), visit["region"])
    )
    for row in collect_rows(active_users_approx_stream(spark, data.path, settings)):
        group = groups.pop((row["event_date"], row["region"]))
        assert_close(row["approx_users"], group)
        event_times = [visit["event_time"] for visit in group]
        assert (row["first_time"], row["last_time"]) == (
            min(event_times),
            max(event_times),
        )
    assert not groups


def test_campaign_reach(spark, data, visits):
    groups = group_by_key(
        visits, lambda visit: (visit["campaign_id"], visit["event_time"].date())
    )
    result = campaign_reach_approx(spark, data.path).collect()
    assert sorted(row[:2] for row in result) == sorted(key for key in groups if key[0])
    for row in result:
        by_age = {
            (row.event_date - day).days: rows
            for (name, day), rows in groups.items()
            if name == row.campaign_id
        }
        assert (row.event_date - row.first_date).days == max(by_age)
        for estimate, lookback in (
            (row.reach_1d, 1),
            (row.reach_7d, 7),
            (row.reach_to_date, math.inf),
        ):
            assert_close(
                estimate,
                [
                    visit
                    for age, rows in by_age.items()
                    if 0 <= age < lookback
                    for visit in rows
                ],
            )


def test_detects_hot_keys_among_many_rare_keys(spark, data):
    keys = (
        [f"rare{n}" for n in range(60_000)]
        + ["hot"] * 30_000
        + [""] * 2_000
        + ["warm"] * 900
        + [None] * 999
    )
    random.Random(10).shuffle(keys)
    for file_index in range(4):
        data.add(
            "topic_records",
            [{"topic": "busy", "record_key": key} for key in keys[file_index::4]],
        )
    data.add(
        "topic_records",
        [{"topic": "quiet", "record_key": "only"}, {"topic": "keyless"}],
    )
    result = hot_keys_approx(spark, data.path).collect()
    assert sorted(row[:2] for row in result) == [
        ("busy", ""),
        ("busy", "hot"),
        ("quiet", "only"),
    ]
    exact_counts = Counter([*keys, "only"])
    for row in result:
        assert row.topic_total == (92_900 if row.topic == "busy" else 1)
        assert (
            abs(row.approx_records - exact_counts[row.record_key])
            <= 0.005 * row.topic_total
        )


def test_percentiles(spark, small, data):
    rng = random.Random(11)
    readings = read_distinct_events(small, TELEMETRY.archive)
    readings += [
        {**readings[0], "event_id": f"e{n}", "metric_value": rng.expovariate(1)}
        for n in range(60_000)
    ]
    data.add(TELEMETRY.archive, readings[::2]).add(
        TELEMETRY.archive, readings[1::2] + readings[:500]
    )
    groups = group_by_key(
        readings, lambda row: (row["metric_name"], row["platform"], row["app_version"])
    )
    for row in telemetry_percentiles_approx(spark, data.path).collect():
        values = sorted(reading["metric_value"] for reading in groups.pop(row[:3]))
        count = len(values)
        assert (row.readings, row.min_value, row.max_value) == (
            count,
            values[0],
            values[-1],
        )
        for name, quantile in PERCENTILES.items():
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count), count)
            assert values[low - 1] <= row[name] <= values[high - 1]
    assert not groups
