"""Test deduplication and incremental file reads when loading archived events into the silver layer."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit

from eventweir.domains import ORDER
from eventweir.operators.frames import create_small_dataframe
from eventweir.operators.skew import drop_duplicate_rows
from eventweir.sources.archives import FILE_PATH, read_files, read_table
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.runner import process_new_files
from tests.helpers import LARGE_DATA_CONF, DataFolder, session_settings


@pytest.mark.parametrize(
    "conf", [{}, LARGE_DATA_CONF], ids=["few repeated keys", "many repeated keys"]
)
def test_drops_only_exact_duplicate_rows(spark, conf):
    rows = [
        ("once", 1),
        ("other", 1),
        ("other", 2),
        (None, 1),
        *[("copy", 1), (None, None)] * 20,
    ]
    with session_settings(spark, conf):
        deduplicated_df = drop_duplicate_rows(
            create_small_dataframe(spark, rows, "id string, amount int"), ["id"]
        )
        assert Counter(map(tuple, deduplicated_df.collect())) == Counter(set(rows))


@pytest.mark.parametrize("folder", ["plain", "with space+%20é"])
def test_each_batch_reads_only_its_own_files(spark, tiny, tmp_path, settings, folder):
    data = DataFolder(tmp_path / folder, tiny)
    batches = []
    for event_ids in ("aab", "c"):
        data.add(ORDER.archive, [{"event_id": event_id} for event_id in event_ids])

    def capture_batch(paths, _):
        rows = read_files(spark, data.path, ORDER.archive, paths).collect()
        batches.append("".join(sorted(row.event_id for row in rows)))

    process_new_files(
        "ids",
        data.path,
        ORDER.archive,
        capture_batch,
        Warehouse(spark, settings.warehouse),
        settings,
        [FILE_PATH],
    )
    assert batches == ["", "aab", "c"]


def test_read_fails_when_file_is_missing(spark, data):
    data.add(ORDER.archive, [{"event_id": "a"}])
    missing_paths_df = read_table(spark, data.path, ORDER.archive).select(
        concat(FILE_PATH, lit("-gone")).alias("path")
    )
    with pytest.raises(RuntimeError, match="changed while they were read"):
        read_files(spark, data.path, ORDER.archive, missing_paths_df)
