"""Writers for external stores through their Spark connectors.

The connectors are separate packages that must be on the classpath
(``spark.jars.packages``); these functions only set their documented options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.functions import json as J


def kafka_writer(messages: DataFrame, servers: str, topic: str | None = None):
    """Messages ``(topic, key, value)`` to Kafka; ``topic`` fixes one topic for all."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if topic is None:
        cols.insert(0, F.col("topic"))
    w = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers)
    return w.option("topic", topic) if topic else w


def search_index_writer(records: DataFrame, nodes: str, index: str, port: int = 9200,
                        id_column: str | None = None):
    """Records to an Elasticsearch index. With ``id_column`` a replay rewrites
    the same documents instead of adding new ones."""
    w = records.write.format("org.elasticsearch.spark.sql").option("es.nodes", nodes) \
        .option("es.port", str(port)).option("es.resource", index).option("es.nodes.wan.only", "true")
    if id_column:
        w = w.option("es.mapping.id", id_column)
    return w.mode("append")


def keyed_store_writer(rows: DataFrame, keyspace: str, table: str):
    """Rows in the keyed table's shape to a Cassandra table (an upsert by primary key)."""
    return rows.write.format("org.apache.spark.sql.cassandra") \
        .option("keyspace", keyspace).option("table", table).mode("append")


def message_value(records: DataFrame) -> DataFrame:
    """Records as Kafka-ready ``(key, value)`` with nulls kept in the JSON."""
    return records.select(F.coalesce(F.col("id"), F.lit("None")).alias("key"),
                          J.to_json_keep_nulls(F.struct(*records.columns)).alias("value"))
