"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it left and returns a DataFrame;
all but the last keep the columns of ``documents``. Stages are written to the shared
scratch folder and read back, so a lost executor costs at most one stage."""

from pyspark.sql import DataFrame, SparkSession

from lectern.llm.common import read_table, stored
from lectern.llm.mixing import take_mix
from lectern.llm.near_copies import one_of_each
from lectern.llm.packing import pack
from lectern.llm.passages import without_passages
from lectern.llm.perplexity import good_documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the simple counts and their language's band of perplexity."""
    return good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return one_of_each(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    return without_passages(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack(docs)


STAGES = [("quality rules", quality_rules), ("near copies", near_copies),
          ("shared passages", shared_passages), ("mixing", mixing), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
