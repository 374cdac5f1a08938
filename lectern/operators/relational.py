"""Joins, aggregates and ranks used across the warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.config import checkpoint_root


def attach_metrics(dim: DataFrame, metrics: list[DataFrame], key: str,
                   zero_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Left-join separately aggregated tables (one row per ``key`` each) onto a
    dimension. Counts and sums named in ``zero_cols`` default to 0; other
    measures stay NULL for entities without rows. No fan-out, because each
    metric table is unique on the key."""
    out = dim
    added: list[str] = []
    for m in metrics:
        out = out.join(m, key, "left")
        added += [c for c in m.columns if c != key]
    out = out.select(*dim.columns, *added)
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(out.schema[c].dataType)))
    return out


def dense_rank_desc(df: DataFrame, measure: str, name: str,
                    buckets: int | None = None) -> DataFrame:
    """Dense rank of ``measure``, highest first, over the whole table (bigint)."""
    return dense_ranks_desc(df, {measure: name}, buckets)


def dense_ranks_desc(df: DataFrame, ranks: dict[str, str],
                     buckets: int | None = None) -> DataFrame:
    """Dense ranks of several numeric measures, highest first, NULLs last, over
    the whole table: ``{measure: rank column}``.

    A single ordered window would rank every distinct value in one task.
    Instead the table is checkpointed once (its inputs are computed once and
    lineage is cut), one pass over it takes approximate quantiles of all
    measures (``buckets`` - 1 cut points each, a few hundred floats on the
    driver), each distinct value falls in a value range, ranks are taken
    within the ranges in parallel, and each range's offset is a running count
    over the small table of range sizes (one row per range, broadcast). A
    range holds at most about rows / ``buckets`` values, however skewed the
    measure is. ``buckets`` defaults to the shuffle partitions.
    """
    checkpoint_root(df.sparkSession)
    base = df.checkpoint(eager=True)
    n = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / n for i in range(1, n)]
    measures = list(ranks)
    cuts = (base.approxQuantile(measures, probs, 1.0 / (4 * n)) if probs
            else [[] for _ in measures])
    out = base
    for measure, bounds in zip(measures, cuts):
        ranked = _ranged_dense_rank(base.select(F.col(measure).alias("_v")).distinct(),
                                    sorted(set(bounds), reverse=True), ranks[measure])
        out = out.join(ranked, out[measure].eqNullSafe(ranked["_v"]), "left").drop("_v")
    return out


def _ranged_dense_rank(values: DataFrame, bounds: list[float], name: str) -> DataFrame:
    """``values`` (column ``_v``, distinct) with their descending dense rank;
    ``bounds`` are descending cut points of the value ranges."""
    x = F.col("_v").cast("double")
    cut = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    # the number of cut points above the value: a range id that never grows
    # with the value
    in_range = F.when(F.col("_v").isNull(), F.lit(len(bounds) + 1)).otherwise(
        F.size(F.filter(cut, lambda b: b > x)))
    tagged = values.withColumn("_r", in_range.cast("int"))
    local = tagged.withColumn(
        "_l", F.dense_rank().over(Window.partitionBy("_r").orderBy(F.desc_nulls_last("_v"))))
    sizes = tagged.groupBy("_r").agg(F.count(F.lit(1)).alias("_n"))
    # one row per value range: at most len(bounds) + 2 rows, so the window and
    # the broadcast are bounded by the range count, not the data
    offsets = sizes.select("_r", F.coalesce(F.sum("_n").over(
        Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    return (local.join(F.broadcast(offsets), "_r")
            .select("_v", (F.col("_o") + F.col("_l")).cast("bigint").alias(name)))


def share_of_total(df: DataFrame, measure: str, name: str,
                   partition: list[str] | None = None, scale: float = 100.0) -> DataFrame:
    """``measure`` as a share of its total over ``partition`` (or the whole
    table), times ``scale``. ``df`` is a grouped table, small enough per partition for
    one task: a window reads it once, while a total joined back would compute it twice."""
    total = F.sum(measure).over(Window.partitionBy(*(partition or [])))
    share = F.try_divide(F.col(measure).cast("double"), total.cast("double")) * F.lit(scale)
    return df.select(*df.columns, share.alias(name))


def mode_of(col: str) -> Column:
    """Most frequent non-null value; ties go to the smallest value."""
    return F.mode(F.col(col), deterministic=True)
