"""Record schemas and the feed-to-record field map, declared once."""

from __future__ import annotations

from pyspark.sql import types as T

# Incident record fields, in message order, with their Spark types.
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("reportBy", T.StringType()),
    ("nThumbsUp", T.LongType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("type", T.StringType()),
    ("subtype", T.StringType()),
    ("street", T.StringType()),
    ("reportRating", T.LongType()),
    ("reliability", T.LongType()),
    ("location", T.StructType([
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ])),
    ("timestamp", T.LongType()),
    ("id", T.StringType()),
    ("additional_info", T.StringType()),
]

# Jam record fields, in message order, with their Spark types.
JAM_FIELDS: list[tuple[str, T.DataType]] = [
    ("severity", T.LongType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("speedKMH", T.LongType()),
    ("length", T.LongType()),
    ("roadType", T.StringType()),
    ("delay", T.LongType()),
    ("street", T.StringType()),
    ("id", T.StringType()),
    ("timestamp", T.LongType()),
    ("updateMillis", T.LongType()),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in INCIDENT_FIELDS])
JAM_SCHEMA = T.StructType([T.StructField(n, t) for n, t in JAM_FIELDS])

INCIDENT_COLUMNS = [n for n, _ in INCIDENT_FIELDS]
JAM_COLUMNS = [n for n, _ in JAM_FIELDS]

# Record field -> feed field, where the feed uses another name.
# location.longitude/latitude come from the feed's location.x/location.y.
INCIDENT_FEED_NAMES = {"timestamp": "pubMillis", "additional_info": "additionalInfo"}
JAM_FEED_NAMES = {"timestamp": "pubMillis"}

# Topic names of the two record kinds.
INCIDENT_TOPIC = "incidents"
JAM_TOPIC = "jams"
RECORD_TOPICS = (INCIDENT_TOPIC, JAM_TOPIC)

# Region label for a snapshot whose URL is not in the catalogue.
UNKNOWN_REGION = "unknown_city"

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# History tables carry the writing batch and the message offset first.
INCIDENT_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("offset", T.LongType())]
    + list(INCIDENT_SCHEMA.fields))
JAM_LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("offset", T.LongType())]
    + list(JAM_SCHEMA.fields))


def long_fields(fields: list[tuple[str, T.DataType]]) -> list[str]:
    """Names of the bigint fields of a record kind."""
    return [n for n, t in fields if isinstance(t, T.LongType)]
