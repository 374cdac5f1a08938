"""Overlap join of time intervals within a key, without comparing every pair
of a key's intervals.

Each interval is assigned a level whose bucket width is at least its length
(widths grow by a factor of 4 from 15 minutes), and is listed in the one or
two buckets of that level it covers. Every interval's start is probed in the
bucket containing it at every level in use. Two intervals overlap exactly
when the later-starting one's start lies inside the other, so joining probes
to covers on (key, level, bucket) and checking containment finds each
overlapping pair once, in the bucket of the later start. Work grows with the
number of overlapping pairs plus near misses in the same bucket, not with the
square of a key's interval count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import epoch_micros

BASE_WIDTH_US = 15 * 60 * 1_000_000
GROWTH = 4


def _width(level) -> "F.Column":
    return F.lit(BASE_WIDTH_US) * F.pow(F.lit(GROWTH), level).cast("bigint")


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs of rows with equal ``key`` whose half-open intervals
    [start, end) overlap: key, a, b (ids, a < b), overlap_us."""
    iv = (df.where(F.col(key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                   & (F.col(end) > F.col(start)))
          .select(F.col(key).alias("k"), F.col(id_col).alias("id"),
                  epoch_micros(start).alias("s"), epoch_micros(end).alias("e")))
    length = F.col("e") - F.col("s")
    level = F.greatest(F.lit(0), F.ceil(F.log(float(GROWTH),
                                              length / F.lit(float(BASE_WIDTH_US))))).cast("int")
    iv = iv.withColumn("lvl", level)
    w = _width(F.col("lvl"))
    covers = iv.select("k", "id", "s", "e", "lvl", F.explode(F.sequence(
        F.floor(F.col("s") / w), F.floor((F.col("e") - 1) / w))).alias("bucket"))
    # a level per power of GROWTH in the interval lengths: at most 20 in 64-bit microseconds
    levels = sorted(r[0] for r in iv.select("lvl").distinct().collect())
    if not levels:
        return iv.select(F.col("k").alias(key), F.col("id").alias("a"), F.col("id").alias("b"),
                         F.lit(0).cast("bigint").alias("overlap_us")).limit(0)
    probes = iv.select("k", F.col("id").alias("pid"), F.col("s").alias("ps"),
                       F.col("e").alias("pe"),
                       F.explode(F.array(*[F.lit(lv) for lv in levels])).alias("lvl"))
    probes = probes.withColumn("bucket", F.floor(F.col("ps") / _width(F.col("lvl"))))
    j = probes.join(covers, ["k", "lvl", "bucket"])
    inside = (F.col("s") <= F.col("ps")) & (F.col("ps") < F.col("e"))
    later = (F.col("s") < F.col("ps")) | ((F.col("s") == F.col("ps")) & (F.col("id") < F.col("pid")))
    hits = j.where(inside & later & (F.col("id") != F.col("pid")))
    overlap = F.least(F.col("e"), F.col("pe")) - F.col("ps")
    return hits.select(F.col("k").alias(key),
                       F.least("id", "pid").alias("a"), F.greatest("id", "pid").alias("b"),
                       overlap.alias("overlap_us"))


def latest_running(events: DataFrame, periods: DataFrame, key: str, at: str, start: str, end: str,
                   carry: list[str]) -> DataFrame:
    """Each row of ``events`` with the columns ``carry`` of the period that runs at its
    moment ``at`` for its ``key``: the one that started last, then the one with the largest
    ``carry``. A period runs from ``start`` until before ``end``, or for good if that is null.
    Events without a running period, and nulls in ``key``, ``at`` or ``start``, are left out.

    The periods of a key are first cut into stretches in which the same one counts. An event then
    meets one stretch at most, so the events are neither grouped nor sorted by all their columns.
    """
    last = events.select(F.max(F.year(at))).scalar()
    own = periods.select(F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"),
                         F.struct(F.col(start).alias("_start"), *carry).alias("_period"))
    # what counts changes only where a period starts or ends
    changes = (own.select("_key", F.explode(F.array("_start", "_end")).alias("_from"))
               .where(F.year("_from") <= last).distinct()
               .withColumn("_until", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from"))))
    stretches = (_running(changes.withColumnRenamed("_key", "_whose"), own, "_whose", "_from", last)
                 .groupBy(F.col("_whose").alias("_key"), F.col("_from").alias("_start"), F.col("_until").alias("_end"))
                 .agg(F.max("_period").alias("_period")))
    return _running(events, stretches, key, at, last).select(
        *events.columns, *[F.col(f"_period.{c}").alias(c) for c in carry])


def _running(events: DataFrame, periods: DataFrame, key: str, at: str, last) -> DataFrame:
    """Pairs of events and periods (_key, _start, _end) that run at their moment. Both sides meet
    within a key and a calendar year up to ``last``, so that only periods of the event's own time
    are compared and a busy key is spread over its years."""
    years = (periods.withColumn("_first_year", F.year("_start"))
             .withColumn("_last_year", F.least(F.year("_end"), last)).where("_first_year <= _last_year")
             .withColumn("_year", F.explode(F.sequence("_first_year", "_last_year"))))
    running = ((F.col(key) == F.col("_key")) & (F.year(at) == F.col("_year"))
               & (F.col("_start") <= F.col(at)) & (F.col("_end").isNull() | (F.col("_end") > F.col(at))))
    return events.join(years, running)


def uncovered_days(runs: DataFrame, covers: DataFrame, key: str) -> DataFrame:
    """The longest unbroken stretches of days of each run that no cover holds.

    ``runs`` has one row per ``key`` with the dates ``first`` and ``last``; ``covers`` any number
    with ``start`` and ``end``. All days count, both ends included; covers may overlap, nest
    and repeat, and those with a null or reversed date cover nothing. Returns the columns of
    ``runs`` with ``gap_start`` and ``gap_end``.
    """
    # one cover per first day: a key never has more of them than days
    widest = (covers.where("start <= end").groupBy(F.col(key).alias("_key"), F.col("start").alias("_start"))
              .agg(F.max("end").alias("_end")))
    runs = runs.where("first <= last")
    inside = (F.col(key) == F.col("_key")) & (F.col("_start") <= F.col("last")) & (F.col("_end") >= F.col("first"))
    closing = runs.withColumns({"_start": F.date_add("last", 1), "_end": F.date_add("last", 1)})
    before = F.max("_end").over(Window.partitionBy(key).orderBy("_start")
                                .rowsBetween(Window.unboundedPreceding, -1))
    return (runs.join(widest, inside).drop("_key").unionByName(closing)
            .withColumn("gap_start", F.greatest("first", F.date_add(before, 1)))
            .withColumn("gap_end", F.date_sub("_start", 1)).where("gap_start <= gap_end")
            .select(*runs.columns, "gap_start", "gap_end"))
