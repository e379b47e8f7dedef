"""Latest state per key, history clean-up and the keyed current-state shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_id(c: Column | str = "id") -> Column:
    """True for an id that can key current state: not null and not empty."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def latest_by_key(df: DataFrame, key: str = "id", order_by: tuple = ("offset",),
                  require_usable_key: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple, taken whole.

    Nulls in the winning row replace earlier values. The aggregate is
    ``max_by`` over a struct, so each task reduces its rows to one per key
    before the shuffle; a hot key costs one row per task, not all its rows.
    A null in an ordering column ranks below every value. ``order_by`` holds
    column names or expressions (negate one to keep the least instead).
    """
    cols = df.columns
    src = df.where(usable_id(key)) if require_usable_key else df
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    return (src.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_latest"))
            .select("_latest.*"))


def current_from_log(log: DataFrame) -> DataFrame:
    """Current records from a history log: the last arrival per usable id."""
    return latest_by_key(log, "id", ("offset",))


def dedupe_log(log: DataFrame, columns: list[str] | None = None,
               where: Column | None = None) -> DataFrame:
    """History without the copies a replayed batch wrote: one row per offset.

    Copies of an offset are identical rows, so a row filter may run before
    the de-duplication (``where``) and the de-duplication is a plain
    ``distinct`` over the needed ``columns``: a hash aggregate that drops
    copies inside each task before the shuffle and carries only those
    columns.
    """
    src = log.where(where) if where is not None else log
    src = src.select(*columns) if columns else src
    return src.distinct()


def keyed_store_shape(records: DataFrame, key_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows in the keyed table's shape, and the rows it must reject.

    Column names are folded to lower case, ``location`` becomes a map from
    ``longitude``/``latitude`` without its null entries, and rows whose id is
    null or empty go to the rejects.
    """
    record_cols = [c for c in records.columns if c not in key_columns]
    out = []
    for c in record_cols:
        if c == "location":
            loc = F.col("location")
            m = F.map_filter(F.create_map(F.lit("longitude"), loc["longitude"],
                                          F.lit("latitude"), loc["latitude"]),
                             lambda k, v: v.isNotNull())
            out.append(F.when(loc.isNotNull(), m).alias("location"))
        else:
            out.append(F.col(c).alias(c.lower()))
    shaped = records.select(*key_columns, *out)
    ok = usable_id("id")
    return shaped.where(ok), records.where(~ok | F.col("id").isNull())
