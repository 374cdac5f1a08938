"""Incremental loading: cursors, version collapsing, upserts and merges.

A feed delivers every version of a row, so keys repeat. Loads keep one row per
key. All operators here are declarative DataFrame plans: one aggregation per
key (partially aggregated on the map side, so a hot key never sits whole in one
task) and anti/left joins against the stored table.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lectern.functions.dates import epoch_micros, wall_clock


def _cursor_literal(df: DataFrame, cursor: str, value) -> Column:
    """A literal of the cursor column's own type, so the filter reaches the scan."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    dtype = df.schema[cursor].dataType
    if isinstance(dtype, DateType):
        if value.time() != dt.time():
            # a date is after a mid-day instant only from the next day on
            return F.lit(value.date() + dt.timedelta(days=1)), True
        return F.lit(value.date()), False
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return wall_clock(value).cast(dtype), False
    raise TypeError(f"cursor column {cursor} has unsupported type {dtype}")


def after_cursor(df: DataFrame, cursor: str, since, inclusive: bool = False) -> DataFrame:
    """Rows whose cursor is after ``since`` (``>=`` when ``inclusive``).

    NULL cursors never pass. ``since`` is a date, datetime or ISO string; for a
    date column a datetime is compared at its calendar day.
    """
    return df.where(is_after(df, cursor, since, inclusive))


def is_after(df: DataFrame, cursor: str, since, inclusive: bool = False) -> Column:
    """The condition of ``after_cursor``."""
    lit, rounded_up = _cursor_literal(df, cursor, since)
    c = F.col(cursor)
    return (c >= lit) if (inclusive or rounded_up) else (c > lit)


def cursor_order(df: DataFrame, cursor: str) -> Column:
    """Cursor as a sortable bigint (microseconds for timestamps, days for dates)."""
    dtype = df.schema[cursor].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(cursor)).cast("bigint")
    return epoch_micros(F.col(cursor))


def _other_cols(df: DataFrame, *skip: str) -> list[str]:
    return [c for c in df.columns if c not in skip]


def collapse_upserts(batch: DataFrame, key: str, cursor: str,
                     update_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key, as if versions were applied in cursor order.

    Columns in ``update_cols`` come from the version standing for the latest
    cursor value, every other column from the one standing for the earliest.
    Among versions sharing a cursor value, the largest by the remaining columns
    (table order, NULL smallest) stands for it. One ``max(struct)`` per side,
    so the plan is a single partially aggregated shuffle on the key.
    """
    others = _other_cols(batch, key, cursor)
    earliest = F.max(F.struct((-cursor_order(batch, cursor)).alias("_o"),
                              *[F.col(c) for c in others], F.col(cursor)))
    latest = F.max(F.struct(F.col(cursor).alias("_o"), *[F.col(c) for c in others],
                            F.col(cursor)))
    g = batch.groupBy(key).agg(earliest.alias("_first"), latest.alias("_last"))
    cols = [F.col(key)]
    for c in batch.columns:
        if c == key:
            continue
        side = "_last" if c in update_cols else "_first"
        cols.append(F.col(f"{side}.{c}").alias(c))
    return g.select(*cols)


def extreme_versions(versions: DataFrame, key: str, cursor: str) -> DataFrame:
    """At most two full rows per key: the version standing for the earliest
    cursor and the one standing for the latest (one row when they coincide).

    ``collapse_upserts`` of these rows equals ``collapse_upserts`` of all the
    versions, and extremes of a union are extremes of the parts' extremes, so
    keeping only these makes later merges exact whatever order versions arrive
    in, and replaying a batch changes nothing.
    """
    cols = versions.columns
    others = _other_cols(versions, key, cursor)
    g = versions.groupBy(key).agg(
        F.max(F.struct((-cursor_order(versions, cursor)).alias("_o"),
                       *[F.col(c) for c in others], F.col(cursor).alias("_c"))).alias("_f"),
        F.max(F.struct(F.col(cursor).alias("_o"), *[F.col(c) for c in others])).alias("_l"))

    def row(side: str, cursor_field: str) -> Column:
        return F.struct(*[F.col(key).alias(key) if c == key
                          else F.col(f"{side}.{cursor_field}").alias(c) if c == cursor
                          else F.col(f"{side}.{c}").alias(c) for c in cols])

    both = F.array_distinct(F.array(row("_f", "_c"), row("_l", "_o")))
    return g.select(F.explode(both).alias("_v")).select(*[F.col(f"_v.{c}").alias(c)
                                                          for c in cols])


def collapse_inserts(batch: DataFrame, key: str, cursor: str) -> DataFrame:
    """One row per key: the version with the earliest cursor; among ties the
    smallest by the remaining columns (table order, NULL smallest)."""
    others = _other_cols(batch, key, cursor)
    first = F.min(F.struct(F.col(cursor).alias("_o"), *[F.col(c) for c in others],
                           F.col(cursor)))
    g = batch.groupBy(key).agg(first.alias("_v"))
    return g.select(F.col(key), *[F.col(f"_v.{c}").alias(c)
                                  for c in batch.columns if c != key])


def after_high_water(source: DataFrame, target: DataFrame, source_col: str,
                     target_col: str) -> DataFrame:
    """Source rows strictly later than the target's maximum of ``target_col``.

    With an empty target, or one whose column is all NULL, every source row is
    returned. The maximum is an uncorrelated scalar subquery, evaluated once on
    the executors; nothing passes through the driver.
    """
    hw = target.select(F.max(F.col(target_col))).scalar()
    return source.where(hw.isNull() | (F.col(source_col) > hw))


def replace_keys(target: DataFrame, fresh: DataFrame, key: str | list[str]) -> DataFrame:
    """Delete+insert: drop every target row whose key occurs in ``fresh`` and add
    all of ``fresh``, so one key may own several rows."""
    keys = [key] if isinstance(key, str) else list(key)
    touched = fresh.select(*keys).distinct()
    kept = target.join(touched, keys, "left_anti").select(*target.columns)
    return kept.unionByName(fresh.select(*target.columns))


def bounded_replace(target: DataFrame, fresh: DataFrame, key: str | list[str], date_col: str,
                    oldest) -> DataFrame:
    """Delete+insert restricted to recent rows: target rows whose key occurs in
    ``fresh`` are replaced only when their ``date_col`` is on or after
    ``oldest``; older target rows always stay.

    Pass the earliest date ``fresh`` touches as ``oldest`` (the caller widens
    the window to it), otherwise an old key present in both would be kept
    twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    recent = F.col(date_col) >= F.lit(oldest)
    touched = fresh.select(*keys).distinct()
    old = target.where(~recent | F.col(date_col).isNull())
    new = target.where(recent).join(touched, keys, "left_anti").select(*target.columns)
    return old.unionByName(new).unionByName(fresh.select(*target.columns))
