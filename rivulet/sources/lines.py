"""Unbounded text lines: a socket, a folder of text files, or a capture table.

All forms give ``(ts, line)``: ``ts`` is the arrival time (the socket
source stamps it) or the captured timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import stream_table


def read_line_stream(spark: SparkSession, *, host: str | None = None, port: int | None = None,
                     text_dir: str | None = None, capture_dir: str | None = None,
                     capture_table: str = "socket_lines",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines from a socket (``host``, ``port``), new text files in ``text_dir``,
    or the capture table (filtered to ``port`` when given)."""
    if host:
        raw = (spark.readStream.format("socket").option("host", host).option("port", port)
               .option("includeTimestamp", True).load())
        return raw.select(F.col("timestamp").alias("ts"), F.col("value").alias("line"))
    if text_dir:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.text(text_dir)
        return raw.select(F.current_timestamp().alias("ts"), F.col("value").alias("line"))
    if not capture_dir:
        raise ValueError("give host and port, text_dir, or capture_dir")
    captured = stream_table(spark, capture_dir, capture_table,
                            max_files_per_trigger=max_files_per_trigger)
    if port is not None:
        captured = captured.filter(F.col("port") == port)
    return captured.select("ts", "line")
