"""The archive of all broker topics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rivulet.sources.topics import read_topic
from rivulet.streaming.archive import COLUMNS, archive_stream, read_archive
from rivulet.streaming.runner import every, stream_folders

CAPTURES = ("taxi_ride_msgs", "taxi_fare_msgs", "post_msgs", "station_msgs")

# Every message of the four captures once, as received.
TOPIC_ARCHIVE_SQL = " UNION ALL ".join(
    f'SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", "timestampType", '
    f"key, value FROM {table}" for table in CAPTURES)


def topic_archive(spark: SparkSession, data_dir: str,
                  topics: Sequence[str] = ("taxirides", "taxifares", "posts", "station-readings"),
                  checkpoint: str | None = None, output: str | None = None, interval: str | None = None,
                  **source) -> DataFrame:
    """Capture the ride, fare, post and station topics in an archive in ``output``
    that holds every message exactly once, byte for byte.

    ``source`` goes to :func:`read_topic`: one subscription to all ``topics``
    with ``bootstrap_servers``, else the capture tables.
    """
    if source.get("bootstrap_servers"):
        messages = read_topic(spark, topic=",".join(topics), **source).select(*COLUMNS)
    else:
        messages = reduce(DataFrame.unionByName, [
            read_topic(spark, capture_dir=data_dir, capture_table=table, **source).select(*COLUMNS)
            for table in CAPTURES])
    checkpoint, output = stream_folders(spark, "topic_archive", checkpoint, output)
    archive_stream(messages, output, checkpoint, every(interval))
    return read_archive(spark, output)
