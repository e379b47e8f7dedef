"""Delivery audit: one row per batch, topic and sink with the outcome of the write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = ("query_id string, batch_id bigint, topic string, sink string, rows bigint, "
                "status string, error string, written_at timestamp")


def observed_write(df: DataFrame, write) -> tuple[int | None, str | None]:
    """Run ``write(df)`` while counting the rows that pass through it.

    The count is a metric of the write itself, so the data is not read a
    second time. Returns ``(rows, error)``; ``error`` is None on success.
    """
    obs = Observation()
    watched = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    try:
        write(watched)
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"
    return int(obs.get.get("rows", 0)), None


def audit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Audit records ``(query_id, batch_id, topic, sink, rows, status, error)`` as a DataFrame."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(*r, now) for r in rows], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Append audit records; every attempt is kept, failed ones included."""
    if rows:
        audit_rows(spark, rows).coalesce(1).write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)
