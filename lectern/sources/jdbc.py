"""Extract rows changed after a saved cursor from a database table over JDBC.

The cursor predicate is a DataFrame filter, which Spark pushes into the
database query; the read is split into ``num_partitions`` ranges of a numeric,
date or timestamp column so executors read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lectern.operators.incremental import after_cursor
from lectern.sources.feeds import conform


def read_changed_rows(spark: SparkSession, url: str, table: str, cursor: str, since,
                      schema: StructType | None = None, properties: dict | None = None,
                      partition_column: str | None = None, lower_bound=None,
                      upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Rows of ``table`` whose ``cursor`` is after ``since``, conformed to
    ``schema`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    if schema is not None:
        df = conform(df, schema)
    return after_cursor(df, cursor, since)
