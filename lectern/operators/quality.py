"""Data checks. Each check returns the offending values with counts; a check
passes when its result is empty. All of them are single aggregations or anti
joins, so they run in one pass per table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicates(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once: value, occurrences."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.col(col).cast("string").alias("value"), "occurrences"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null rows per column and total rows, in one pass: column_name, null_rows,
    total_rows."""
    columns = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(columns))
    return row.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)",
                          "_total AS total_rows")


def not_accepted(df: DataFrame, col: str, accepted: list) -> DataFrame:
    """Non-null values outside ``accepted`` (NULL in the list is ignored):
    bad_value as text, bad_rows."""
    allowed = [v for v in accepted if v is not None]
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(allowed)).groupBy(c.alias("_v"))
            .agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.col("_v").cast("string").alias("bad_value"), "bad_rows"))


def orphans(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null foreign keys with no parent row: orphan_value, orphan_rows.

    Counts per value first (partial aggregation), then anti-joins the distinct
    values against the parent keys, so a hot key costs one row, not its rows.
    """
    counts = (child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v"))
              .agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = parent.select(F.col(field).alias("_v")).where(F.col("_v").isNotNull())
    return (counts.join(keys, "_v", "left_anti")
            .select(F.col("_v").cast("string").alias("orphan_value"), "orphan_rows"))
