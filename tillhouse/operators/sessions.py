"""Sessionization: split events into sessions by an inactivity gap.

Events are first pre-aggregated into one span per key and time bucket. The size of a key's window
partition is then bounded by the time range covered, regardless of its event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, unix_micros, when

from tillhouse.functions.dates import to_micros, micros_between


def aggregate_to_spans(
    events: DataFrame, key: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Return ``(*key, start, end, events)`` per key and time bucket.

    Buckets are ``gap`` wide, so a session boundary never falls inside a span.
    """
    event_micros = unix_micros(time_column)
    bucket = (event_micros - pmod(event_micros, lit(to_micros(gap)))).alias("_stretch")
    spans = events.groupBy(*key, bucket).agg(
        F.min(time_column).alias("start"),
        F.max(time_column).alias("end"),
        count("*").alias("events"),
    )
    return spans.drop("_stretch")


def with_session_start(
    spans: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add each span's ``session_start``.

    Spans may overlap. Inactivity longer than ``gap`` starts a new session.
    """
    window = Window.partitionBy(*key).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(max_previous_end, "start") <= to_micros(gap)
    marked = spans.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("start"))
    )
    return marked.withColumn("session_start", F.max("session_start").over(window))
