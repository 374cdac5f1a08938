"""Read raw feeds and lookups, conformed to their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern import schemas


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to the
    declared types. Extra source columns are dropped and a missing column is an
    error. With ANSI mode on, a value that does not cast fails the read."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables, as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw feed conformed to its declared schema (extra columns dropped)."""
    return conform(read_table(spark, base_dir, name), schemas.FEEDS[name].schema)


def read_lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A lookup table typed as declared."""
    return conform(read_table(spark, base_dir, name), schemas.LOOKUPS[name])
