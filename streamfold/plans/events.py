"""Latest event per user from event messages.

Events travel as keyed JSON messages like reviews do; this job decodes and parses them
against the event schema, lifts the payload fields (they replace the envelope's own
``value``), and keeps each user's newest event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfold.functions.messages import decode, flatten, parse
from streamfold.operators.versions import latest

# Payload layout of event messages.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])
# Event times are wall-clock values written with microseconds.
EVENT_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def event_rows(messages: DataFrame) -> DataFrame:
    """Decode and parse event messages into one typed row per message."""
    parsed = parse(decode(messages), EVENT_SCHEMA, flag=None, options=EVENT_JSON_OPTIONS)
    return flatten(parsed, "payload", keep=())


def latest_event_per_user(messages: DataFrame) -> DataFrame:
    """Each user's event with the greatest ts, then greatest event_id, and the integer ``k``
    of its properties (NULL when absent or not a whole number). Events without a user form
    one group, as NULL keys do everywhere else."""
    newest = latest(event_rows(messages), ["user_id"], ["ts", "event_id"])
    k = F.from_json("props", T.StructType([T.StructField("k", T.IntegerType())]))["k"]
    return newest.select("user_id", "event_id", "ts", "event_type", "value", k.alias("k"))
