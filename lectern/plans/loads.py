"""Loading the seven raw feeds and the four lookups.

A first build applies a whole feed to an empty table; ``Warehouse`` in
``lectern.plans.refresh`` applies later batches to stored tables with the same
operators.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.config import stored
from lectern.operators import incremental as inc
from lectern.sources import feeds


ERASED_USERS = "erased_users"       # ids whose rows no load may bring back


def load_batch(batch: DataFrame, spec: schemas.FeedSpec,
               since=schemas.INITIAL_CURSOR) -> DataFrame:
    """Rows of a conformed feed batch collapsed to one per key, as a load into an
    empty table: rows with a cursor after ``since`` only."""
    fresh = inc.after_cursor(batch, spec.cursor, since)
    if spec.mode == "upsert":
        return inc.collapse_upserts(fresh, spec.key, spec.cursor, spec.update_cols)
    return inc.collapse_inserts(fresh, spec.key, spec.cursor)


def versions_table(name: str) -> str:
    """Name of the table holding the extreme versions of an upserted table."""
    return f"{name}__versions"


def without_erased(store, rows: DataFrame) -> DataFrame:
    """``rows`` without those of users that were erased from ``store``."""
    if "user_id" not in rows.columns or not store.exists(ERASED_USERS):
        return rows
    return rows.join(store.read(ERASED_USERS), "user_id", "left_anti").select(*rows.columns)


def merge_upsert(store, spec: schemas.FeedSpec, batch: DataFrame) -> DataFrame:
    """Merge a batch of an upsert feed into ``store``; exact in any arrival order.

    The extreme versions per key are kept beside the table; the table is their
    collapse. Returns the batch rows (the touched keys).
    """
    state, batch = versions_table(spec.name), without_erased(store, batch)
    prior = store.read(state).select(*spec.columns) if store.exists(state) \
        else batch.limit(0)
    merged = inc.extreme_versions(prior.unionByName(batch), spec.key, spec.cursor)
    merged = merged.checkpoint(eager=True)
    store.write(state, merged)
    store.write(spec.name, inc.collapse_upserts(merged, spec.key, spec.cursor,
                                                spec.update_cols))
    return batch


def merge_insert(store, spec: schemas.FeedSpec, batch: DataFrame) -> DataFrame:
    """Merge a batch of an insert-only feed into ``store``: unseen keys are
    appended as a new segment; a version that precedes the stored one (earlier
    cursor, or equal cursor and smaller remaining columns) replaces it.
    Returns the rows added or replaced, old and new versions (touched keys)."""
    collapsed = inc.collapse_inserts(without_erased(store, batch), spec.key, spec.cursor)
    if not store.exists(spec.name):
        store.write(spec.name, collapsed)
        return store.read(spec.name)
    current = store.read(spec.name).select(*spec.columns)
    others = [c for c in spec.columns if c not in (spec.key, spec.cursor)]

    def order(prefix: str = "") -> Column:
        return F.struct(F.col(f"{prefix}{spec.cursor}").alias("_o"),
                        *[F.col(f"{prefix}{c}").alias(c) for c in others])

    # new rows, and earlier versions beside the stored ones that they replace; of stored rows
    # before the whole batch, which none of it can precede, only the key travels
    begin = batch.select(F.min(spec.cursor)).scalar()
    known = current.select(F.col(spec.key).alias("_key"),
                           F.when(F.col(spec.cursor) >= begin, F.struct(*spec.columns)).alias("_old"))
    merged = stored(collapsed.join(known, F.col(spec.key) == F.col("_key"), "left")
                    .where(F.col("_key").isNull() | (order() < order("_old.")))
                    .select(*spec.columns, "_old"), "merged")
    added = merged.select(*spec.columns)
    replaced = merged.where("_old is not null").select("_old.*")
    if not replaced.isEmpty():
        kept = current.join(replaced.select(spec.key), spec.key, "left_anti").select(*spec.columns)
        store.write(spec.name, kept.unionByName(added))
        return added.unionByName(replaced)
    if not added.isEmpty():
        store.append(spec.name, added)
    return added


class Sources:
    """The feeds and lookups of one data folder, and their first-build loads.

    Every property is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def feed(self, name: str) -> DataFrame:
        return feeds.read_feed(self.spark, self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        return feeds.read_table(self.spark, self.data_dir, name)

    def lookup(self, name: str) -> DataFrame:
        return feeds.read_lookup(self.spark, self.data_dir, name)

    def loaded(self, name: str) -> DataFrame:
        return load_batch(self.feed(name), schemas.FEEDS[name])

    @cached_property
    def authors(self) -> DataFrame:
        return self.loaded("authors")

    @cached_property
    def books(self) -> DataFrame:
        return self.loaded("books")

    @cached_property
    def users(self) -> DataFrame:
        return self.loaded("users")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.loaded("subscriptions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.loaded("payments")

    @cached_property
    def sessions(self) -> DataFrame:
        return self.loaded("reading_sessions")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.loaded("reviews")
