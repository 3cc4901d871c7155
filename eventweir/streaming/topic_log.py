"""A minimal consumer that logs every record from the four topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, lit

from eventweir.jobs import job
from eventweir.settings import DEFAULT_SETTINGS, Settings
from eventweir.sources.topics import POSITION_COLUMNS, stream_records
from eventweir.sources.warehouse import Warehouse
from eventweir.streaming.progress import INTAKE
from eventweir.streaming.runner import run_stream

LOG_PREFIX = "EVENT_RECEIVED: "


def format_log_lines(records: DataFrame) -> DataFrame:
    line = concat(lit(LOG_PREFIX), "record_value")
    return records.select(*POSITION_COLUMNS, "record_time", line.alias("log_line"))


@job
def topic_log_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Log every record from the four topics exactly once, across restarts, and return the stored log.

    Records are not parsed. The watermark only exposes event-time progress in the progress
    reports; it drops no records because the query has no stateful operator.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    records = stream_records(spark, data_dir, settings, settings.topics).observe(
        INTAKE, count("*")
    )
    writer = format_log_lines(
        records.withWatermark("record_time", settings.watermark_delay)
    ).writeStream
    schema = format_log_lines(records).schema
    path = warehouse.path("logs", "topic_log")
    run_stream(
        "topic_log", writer.format("parquet").option("path", path), warehouse, settings
    )
    return spark.read.schema(schema).parquet(path)
