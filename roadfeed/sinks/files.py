"""Parquet sinks that make replays harmless.

Every write lands in a partition named by the writing query and batch, and
partitions are overwritten dynamically: writing a batch again replaces what
that batch wrote before instead of adding to it.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadfeed.operators import state
from roadfeed.sinks import fs

BATCH_COLUMNS = ["query_id", "batch"]
SCHEMA_FILE = "_schema.json"


def _stamp(df: DataFrame, query_id: str, batch_id: int | Column) -> DataFrame:
    return df.withColumn("query_id", F.lit(query_id)).withColumn("batch", F.lit(batch_id).cast("long"))


def write_batch(df: DataFrame, path: str, query_id: str, batch_id: int | Column,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch into its own partition; a second write of it replaces the first.

    ``batch_id`` may be a column, which writes several batches at once.
    """
    stamped = _stamp(df, query_id, batch_id)
    # A batch without rows leaves no file to read the columns from.
    if not fs.exists(df.sparkSession, f"{path}/{SCHEMA_FILE}"):
        fs.write_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", stamped.schema.json())
    stamped.write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*BATCH_COLUMNS, *partition_by).parquet(path)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by :func:`write_batch`, without the batch columns."""
    return read_stamped(spark, path).drop(*BATCH_COLUMNS)


def read_stamped(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by :func:`write_batch`, even if that was no row at all."""
    schema = fs.read_text(spark, f"{path}/{SCHEMA_FILE}")
    reader = spark.read.schema(StructType.fromJson(json.loads(schema))) if schema else spark.read
    return reader.parquet(path)


def _remove_own(spark: SparkSession, made: set[str], replaced: list[str]) -> None:
    """Delete those of the ``replaced`` folders that are among ``made``, the caller's own of this run."""
    for folder in made.intersection(replaced):
        fs.delete(spark, folder)
        made.remove(folder)


class HistoryTable:
    """A table of sightings that grows batch by batch and can be compacted.

    :meth:`compact` folds the batches since the last time into one new part. When
    ``PARTS`` parts of one size have gathered they are folded too, so a row is
    rewritten a few times at most and the number of folders stays small. The table then
    points at its new parts in one step, under names never used before: an interrupted
    compaction changes nothing and is in nobody's way. A batch that is run again after it was
    compacted adds nothing. Rows must be told apart by their columns (an offset does):
    of equal rows, compaction keeps one. One writer at a time is assumed.
    """

    PARTS = 8

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: set[str] = set()

    def _state(self) -> dict:
        """Parts with their size class, the folder of later batches, and the ranges of batches folded, per query."""
        text = fs.read_text(self.spark, f"{self.path}/_parts.json")
        return json.loads(text) if text else {"parts": [], "batches": "batches-0", "folded": {}}

    def append(self, df: DataFrame, query_id: str, batch_id: int | Column) -> None:
        """Add a batch; adding it again replaces it."""
        folder = f"{self.path}/{self._state()['batches']}"
        if not fs.exists(self.spark, folder):
            self._made.add(folder)
        write_batch(df, folder, query_id, batch_id)

    def _later(self, state: dict) -> DataFrame | None:
        """Batches not folded yet, with their query and number."""
        folder = f"{self.path}/{state['batches']}"
        if not fs.exists(self.spark, folder):
            return None
        df = read_stamped(self.spark, folder)
        for query, ranges in state["folded"].items():
            for low, high in ranges:
                df = df.where((F.col("query_id") != query) | ~F.col("batch").between(low, high))
        return df

    def _union(self, folders: list[str], later: DataFrame | None) -> DataFrame | None:
        frames = [self.spark.read.parquet(f"{self.path}/{f}") for f in folders]
        frames += [] if later is None else [later.drop(*BATCH_COLUMNS)]
        return reduce(DataFrame.unionByName, frames) if frames else None

    def read(self) -> DataFrame | None:
        """All rows, or None before the first batch."""
        state = self._state()
        return self._union([f for _, f in state["parts"]], self._later(state))

    def batches_since_compaction(self) -> int:
        return fs.count(self.spark, f"{self.path}/{self._state()['batches']}/query_id=*/batch=*")

    def compact(self) -> None:
        """Fold all later batches into a part; replaced folders that this object made are removed."""
        state = self._state()
        later = self._later(state)
        if later is None:
            return
        size, replaced = 0, []
        while len(same := [f for s, f in state["parts"] if s == size]) >= self.PARTS - 1:
            replaced, size = replaced + same, size + 1
        name = uuid.uuid4().hex
        self._union(replaced, later).distinct().write.parquet(f"{self.path}/part-{name}")
        folded = {q: [tuple(r) for r in ranges] for q, ranges in state["folded"].items()}
        for row in later.select(*BATCH_COLUMNS).distinct().collect():  # one row per batch since the last time
            folded.setdefault(row["query_id"], []).append((row["batch"], row["batch"]))
        parts = [[s, f] for s, f in state["parts"] if f not in replaced] + [[size, f"part-{name}"]]
        fs.write_text(self.spark, f"{self.path}/_parts.json", json.dumps({
            "parts": parts, "batches": f"batches-{name}", "folded": {q: _joined(r) for q, r in folded.items()}}))
        _remove_own(self.spark, self._made, [f"{self.path}/{f}" for f in (*replaced, state["batches"])])
        self._made.add(f"{self.path}/part-{name}")


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same whole numbers in as few ranges as possible."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


class KeyedTable:
    """A current-state table keyed by ``key``, updated one batch at a time.

    Each batch's latest row per key is written to its own partition, and a
    read applies last-arrival-wins across partitions (greatest ``order_by``).
    Because that merge is order-free, writing a batch twice, or batches in
    any grouping, gives the same table, and a late batch never rolls a key
    back. :meth:`compact` folds the partitions into a new version folder, after
    which batches of any writer go to a new folder of their own. Versions have
    names never used before, so one in use is never overwritten and an
    interrupted compaction is in nobody's way.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id",
                 order_by: tuple = ("offset",), require_usable_key: bool = True):
        self.spark, self.path, self.key, self.order_by = spark, path.rstrip("/"), key, order_by
        self.require_usable_key = require_usable_key
        self._made: set[str] = set()

    @property
    def _deltas(self) -> str:
        """Where batches go that the current version does not hold yet."""
        return f"{self.path}/deltas-{self.progress().get('version') or 0}"

    def _progress_file(self) -> str:
        return f"{self.path}/_progress.json"

    def progress(self) -> dict:
        """The last applied batch and the current compacted version."""
        text = fs.read_text(self.spark, self._progress_file())
        return json.loads(text) if text else {"last_batch": None, "version": None}

    def _save_progress(self, progress: dict) -> None:
        fs.write_text(self.spark, self._progress_file(), json.dumps(progress))

    def merge(self, rows: DataFrame, query_id: str, batch_id: int) -> None:
        """Upsert a batch: keep its latest row per usable key, written as one partition."""
        self.write_latest(self.latest(rows), query_id, batch_id)

    def latest(self, rows: DataFrame) -> DataFrame:
        """The latest row per usable key."""
        return state.latest_by_key(rows, self.key, self.order_by, self.require_usable_key)

    def write_latest(self, latest: DataFrame, query_id: str, batch_id: int) -> None:
        """Write the outcome of :meth:`latest` as one partition."""
        folder = self._deltas
        if not fs.exists(self.spark, folder):
            self._made.add(folder)
        write_batch(latest, folder, query_id, batch_id)

    def mark_applied(self, batch_id: int) -> None:
        """Record that every batch up to ``batch_id`` has been applied."""
        progress = self.progress()
        if progress.get("last_batch") != batch_id:
            progress["pending"] = progress.get("pending", 0) + 1
        progress["last_batch"] = batch_id
        self._save_progress(progress)

    def read(self, keys: DataFrame | None = None, without: tuple[str, int] | None = None) -> DataFrame | None:
        """The table now: one row per key, greatest ``order_by`` winning; None before the first batch.

        With ``keys`` (a column named as the table's key, without nulls), only the rows of those keys.
        ``without`` leaves out one (query, batch) that is not compacted yet: the table as that batch found it.
        """
        parts = []
        progress = self.progress()
        if progress.get("version") is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/v{progress['version']}"))
        if fs.exists(self.spark, self._deltas):
            deltas = read_stamped(self.spark, self._deltas)
            if without is not None:
                deltas = deltas.where((F.col("query_id") != without[0]) | (F.col("batch") != without[1]))
            parts.append(deltas.drop(*BATCH_COLUMNS))
        if not parts:
            return None
        df = reduce(DataFrame.unionByName, parts)
        return self.latest(df if keys is None else df.join(keys, self.key, "left_semi"))

    def batches_since_compaction(self) -> int:
        """How many applied batches a read merges beyond the last version."""
        return int(self.progress().get("pending", 0))

    def compact_after(self, batches: int) -> None:
        """Compact if at least so many batches have been applied since the last time; 0 never compacts."""
        if batches and self.batches_since_compaction() >= batches:
            self.compact()

    def compact(self) -> None:
        """Fold everything applied so far into a new version; replaced folders that this object made are removed."""
        progress, current = self.progress(), self.read()
        if current is None:
            return
        replaced, version = [self._deltas, f"{self.path}/v{progress.get('version')}"], uuid.uuid4().hex
        current.write.parquet(f"{self.path}/v{version}")
        progress.update(version=version, pending=0)
        self._save_progress(progress)
        _remove_own(self.spark, self._made, replaced)
        self._made.add(f"{self.path}/v{version}")


def ensure_tables(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Create the namespace and the typed incident and jam tables if absent."""
    from roadfeed import schemas

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    made = []
    for name, schema in (("incidents", schemas.INCIDENT_SCHEMA), ("jams", schemas.JAM_SCHEMA)):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({ddl}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        made.append(f"{namespace}.{name}")
    return made
