"""Groups of users connected by shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from eventweir.domains import TELEMETRY
from eventweir.functions.columns import is_non_empty
from eventweir.jobs import job
from eventweir.operators.components import connected_components
from eventweir.operators.skew import with_group_aggregates
from eventweir.sources.archives import read_events


@job
def user_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components by shared devices, to find households and account rings.

    Each device is represented by its minimum user ID, so a device with n users yields n edges, not n^2.
    """
    readings = read_events(spark, data_dir, TELEMETRY).filter(is_non_empty("user_id"))
    user_devices = readings.select("user_id", "device_id").distinct()
    edges = with_group_aggregates(
        user_devices, ["device_id"], holder=F.min("user_id")
    ).select("user_id", "holder")
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    users = (
        edges.groupBy("user_id")
        .agg(count_if(col("user_id") == col("holder")).alias("devices_held"))
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("component", "user_id"))
    )
    with_group_sizes = with_group_aggregates(
        users, ["group_id"], group_users=count("*"), group_devices=F.sum("devices_held")
    )
    return with_group_sizes.select(
        "user_id", "group_id", "group_users", "group_devices"
    )
