"""One job per operator over the stored tables: ``(spark, data_dir)`` in, a
DataFrame out. ``data_dir`` holds ``documents``, ``embeddings``, ``pages``,
``labels`` and ``conversations`` as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.common import read_table
from lectern.llm.line_quality import score_quality
from lectern.llm.main_text import main_text
from lectern.llm.mixing import mix
from lectern.llm.near_copies import near_copy_groups
from lectern.llm.nearest import nearest
from lectern.llm.packing import pack
from lectern.llm.passages import shared_passages
from lectern.llm.perplexity import judge_quality
from lectern.llm.secrets import find_secrets
from lectern.llm.urls import judge_urls


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their targets."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packed piece with a checksum of its token ids."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return near_copy_groups(read_table(spark, data_dir, "documents")).drop("text_hash")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, data_dir, "pages"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document has too."""
    return shared_passages(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain patterns, a digest of their spans, and all
    spans with the keys and tokens that their structure confirms."""
    plain = ["assign", "access", "hex"]

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def spelled(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(spelled(of(*plain)).cast("binary"), 256).alias("base_sha256"), spelled(F.col("spans")).alias("spans"))
