"""Small helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.config import checkpoint_root, stored

__all__ = ["WORD", "numbered", "read_table", "small_side", "stored", "stored_bytes", "word_count"]

WORD = "[^\\x20\\x09-\\x0D]+"   # a run of characters other than ASCII white space


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored_bytes(df: DataFrame) -> int:
    """Size of a stored table's files, as the planner knows it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def small_side(df: DataFrame, most: int = 1 << 18, most_bytes: int = 1 << 23) -> DataFrame:
    """A stored table as one side of a join: sent to all tasks if it has at most
    ``most`` rows in files of ``most_bytes``, so that the other side stays where it is, and
    shuffled like any other table beyond that."""
    small = stored_bytes(df) <= most_bytes and df.limit(most + 1).count() <= most
    return F.broadcast(df) if small else df


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with a running row number from 0 over the whole table in the given
    order. The table is cut into ranges that are numbered side by side; only the
    number of rows per range (one row each) meets in a single task."""
    checkpoint_root(df.sparkSession)
    ranges = (df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.withColumn("_i", inside).join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_start") + F.col("_i")).cast("long").alias(name)))
