"""The daily and hourly refresh jobs.

Both are plain batch jobs that any scheduler can call. They read each feed
from its saved cursor (``>=``, so rows sharing the last cursor value are never
lost), apply it to the stored raw table, write new table versions, run the
checks, and save each cursor only after its table is committed. Every step is
idempotent: a rerun after a failure, or with no new rows, leaves the tables as
one uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.config import stored as scratch
from lectern.operators import incremental as inc
from lectern.operators.quality import union_all
from lectern.plans import checks, models
from lectern.plans.loads import merge_insert, merge_upsert
from lectern.sources.store import TableStore

FeedReader = Callable[[str], DataFrame]

DAILY_FEEDS = ["authors", "books", "users", "subscriptions"]
HOURLY_FEEDS = ["payments", "reading_sessions", "reviews"]
DATE_PART = "_date"
TOUCHED_DAYS = "touched_days"        # days whose rollups are not yet recomputed
BOOK_DAY_COLUMNS = ["book_dstat_sk", "book_sk", "session_date", "total_sessions",
                    "unique_readers", "total_pages_read"]
USER_DAY_COLUMNS = ["user_dstat_sk", "user_sk", "session_date", "total_sessions",
                    "total_pages_read", "total_min_spent"]


def load_feed(spark: SparkSession, store: TableStore, feed: DataFrame,
              spec: schemas.FeedSpec) -> int:
    """Apply the feed rows at or after the saved cursor to the raw table, write
    it, then save the largest loaded cursor. Returns the table's row count."""
    store.create_if_absent(spec.name, spec.schema)
    saved = store.read_cursor(spec.name)
    since = saved or schemas.INITIAL_CURSOR
    batch = inc.after_cursor(feed, spec.cursor, since, inclusive=saved is not None)
    top = batch.agg(F.max(spec.cursor).alias("c")).collect()[0]["c"]
    if top is None:
        return store.read(spec.name).count()
    if spec.mode == "upsert":
        merge_upsert(store, spec, batch)
    else:
        merge_insert(store, spec, batch)
    store.save_cursor(spec.name, top)
    return store.read(spec.name).count()


def _counts(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_daily(spark: SparkSession, feeds: FeedReader, lookups: FeedReader,
                  store: TableStore) -> DataFrame:
    """Load the four master feeds, reload the lookups, rebuild the dimensions
    and calendar, and write a check report. Returns (table_name, row_count)."""
    written: list[tuple[str, int]] = []
    for name in DAILY_FEEDS:
        spec = schemas.FEEDS[name]
        written.append((name, load_feed(spark, store, feeds(name), spec)))
    for name in schemas.LOOKUPS:
        store.write(name, lookups(name))
        written.append((name, store.read(name).count()))
    authors, books, users = (store.read(n) for n in ("authors", "books", "users"))
    dims = {
        "dim_authors": models.dim_authors(authors, books),
        "dim_books": models.dim_books(books, authors),
        "dim_users": models.dim_users(users),
        "dim_date": models.dim_date(spark),
    }
    for name, df in dims.items():
        store.write(name, df)
        written.append((name, store.read(name).count()))
    tables = {n: store.read(n) for n in [*DAILY_FEEDS, *schemas.LOOKUPS, *dims]}
    store.write("check_report_daily", checks.suite(tables))
    return _counts(spark, written)


def _fact(store: TableStore, name: str) -> DataFrame:
    df = store.read(name)
    return df.drop(DATE_PART) if DATE_PART in df.columns else df


def write_fact(store: TableStore, name: str, fact: DataFrame, date_col: str) -> None:
    """Write a whole fact, its files in the order of the day of ``date_col``."""
    store.write(name, fact.withColumn(DATE_PART, F.to_date(date_col)), sorted_by=[DATE_PART])


def update_fact(store: TableStore, name: str, spec: schemas.FeedSpec,
                build: Callable[[DataFrame], DataFrame], date_col: str,
                touched: str | None = None) -> None:
    """Bring a stored fact up to date with its raw table.

    Rebuilt are the raw rows at or after the cursor up to which the fact is known to be
    complete, and those behind fact rows without a user or book key, whose user or book
    may have arrived since. Rows that are new, or differ from what is stored, replace the
    stored ones. The days of both are added to the table ``touched`` before the fact
    changes, so a run that stops at any point leaves them to the next one.

    A raw row only ever gives way to an earlier version. So the stored rows that may change are
    at or after the same cursor or lack a key: few, and the rest of the fact is not compared.
    """
    raw = store.read(spec.name).select(*spec.columns)
    if not store.exists(name):
        write_fact(store, name, build(raw), date_col)
        return
    stored = store.read(name)
    complete = store.read_cursor(f"{name}.complete")
    gap = F.col("user_sk").isNull() | F.col("book_sk").isNull()
    if complete is None:
        old, again = stored, raw
    else:
        reached = inc.is_after(raw, spec.cursor, complete, inclusive=True)
        old = scratch(stored.where(reached | gap), f"{name}-open")
        gaps = scratch(old.where(gap & ~reached).select(spec.key), f"{name}-gaps")
        again = raw.where(reached).unionByName(raw.where(~reached).join(gaps, spec.key, "left_semi")
                                               .select(*raw.columns))
    built = build(again)
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in built.columns if c != spec.key]
    fresh = scratch(built.alias("n").join(
        old.alias("o"), reduce(and_, same, F.col(f"n.{spec.key}") == F.col(f"o.{spec.key}")), "left_anti")
                    .withColumn(DATE_PART, F.to_date(date_col)), f"{name}-fresh")
    if fresh.isEmpty():
        return
    replaced = scratch(old.select(spec.key, DATE_PART).join(fresh.select(spec.key), spec.key), f"{name}-replaced")
    if touched:
        days = fresh.select(DATE_PART).unionByName(replaced.select(DATE_PART)).distinct()
        store.append(touched, days.withColumnRenamed(DATE_PART, "day"))
    if replaced.isEmpty():
        store.append(name, fresh, sorted_by=[DATE_PART])
    else:
        kept = stored.join(replaced, spec.key, "left_anti")
        store.write(name, kept.select(*fresh.columns).unionByName(fresh), sorted_by=[DATE_PART])


def replace_transactions(spark: SparkSession, store: TableStore, subscriptions: DataFrame,
                         payments: DataFrame, dim_users_df: DataFrame,
                         changed_ids: DataFrame | None) -> None:
    """Rebuild every changed subscription's fact rows whole (delete+insert by
    subscription_id); with no stored fact, build it in full."""
    if changed_ids is None or not store.exists("fct_transactions"):
        store.write("fct_transactions",
                    models.fct_transactions(subscriptions, payments, dim_users_df))
        return
    ids = changed_ids.distinct()
    subs = subscriptions.join(ids, "subscription_id", "left_semi")
    pays = payments.join(ids, "subscription_id", "left_semi")
    fresh = models.fct_transactions(subs, pays, dim_users_df)
    current = store.read("fct_transactions")
    store.write("fct_transactions", inc.replace_keys(current, fresh, "subscription_id"))


def read_rollup(store: TableStore, name: str, columns: list[str]) -> DataFrame:
    """A stored rollup in its declared column order."""
    return store.read(name).select(*columns)


def recompute_days(store: TableStore, name: str, builder, fact: DataFrame,
                   days: list[dt.date | None]) -> None:
    """Recompute a daily rollup for the given days from the whole fact and replace them,
    so no day stays partial, however old. ``fact`` holds the column that its files are
    ordered by, so little more than these days is read. The rollup's files are in the order of
    session_date."""
    if not store.exists(name):
        store.write(name, builder(fact.drop(DATE_PART)), sorted_by=["session_date"])
        return
    if not days:
        return

    def among(col: str):
        return F.coalesce(F.col(col).isin([d for d in days if d]), F.lit(None in days))
    fresh = builder(fact.where(among(DATE_PART)).drop(DATE_PART))
    current = store.read(name).select(*fresh.columns)
    store.write(name, current.where(~among("session_date")).unionByName(fresh),
                sorted_by=["session_date"])


def refresh_hourly(spark: SparkSession, feeds: FeedReader, store: TableStore,
                   as_of: dt.date = models.DEFAULT_AS_OF,
                   stop_after_loads: bool = False) -> DataFrame:
    """Load payments, sessions and reviews; extend the facts; recompute touched
    rollup days; rebuild both wide marts; write a check report.

    The dimensions are those the daily job wrote to the same store. With
    ``stop_after_loads`` the job stops after the raw loads, as a failure would;
    the next run completes the facts and marts from what is stored.
    """
    written: list[tuple[str, int]] = []
    for name in HOURLY_FEEDS:
        written.append((name, load_feed(spark, store, feeds(name), schemas.FEEDS[name])))
    if stop_after_loads:
        return _counts(spark, written)
    dim_users_df, dim_books_df = store.read("dim_users"), store.read("dim_books")
    subscriptions, payments = store.read("subscriptions"), store.read("payments")

    session_spec, review_spec = schemas.FEEDS["reading_sessions"], schemas.FEEDS["reviews"]
    loaded = {n: store.read_cursor(n) for n in ("reading_sessions", "reviews")}
    update_fact(store, "fct_reading_sessions", session_spec,
                lambda raw: models.fct_reading_sessions(raw, dim_users_df, dim_books_df),
                "started_at", touched=TOUCHED_DAYS)
    update_fact(store, "fct_reviews", review_spec,
                lambda raw: models.fct_reviews(raw, dim_users_df, dim_books_df), "created_at")

    # subscriptions whose raw row or payments changed since the fact was built
    seen = store.read_cursor("fct_transactions.subscriptions")
    seen_pay = store.read_cursor("fct_transactions.payments")
    changed = None
    if seen is not None and seen_pay is not None:
        # subscriptions written with an unknown user whose user is now known
        late_users = (store.read("fct_transactions").where(F.col("user_sk").isNull())
                      .select("subscription_id")
                      .join(subscriptions.select("subscription_id", "user_id"), "subscription_id")
                      .join(dim_users_df.select("user_id"), "user_id", "left_semi")
                      .select("subscription_id"))
        changed = (inc.after_cursor(subscriptions, "last_change_at", seen, inclusive=True)
                   .select("subscription_id")
                   .unionByName(inc.after_cursor(payments, "last_change_at", seen_pay,
                                                 inclusive=True).select("subscription_id"))
                   .unionByName(late_users))
    sub_top = subscriptions.agg(F.max("last_change_at")).collect()[0][0]
    pay_top = payments.agg(F.max("last_change_at")).collect()[0][0]
    replace_transactions(spark, store, subscriptions, payments, dim_users_df, changed)
    store.save_cursor("fct_transactions.subscriptions", sub_top)
    store.save_cursor("fct_transactions.payments", pay_top)

    # one date per touched day, also those that a stopped run left behind
    days = ([r.day for r in store.read(TOUCHED_DAYS).distinct().collect()]
            if store.exists(TOUCHED_DAYS) else [])
    fact = store.read("fct_reading_sessions")
    recompute_days(store, "daily_book_stats", models.daily_book_stats, fact, days)
    recompute_days(store, "daily_user_stats", models.daily_user_stats, fact, days)
    if days:
        store.write(TOUCHED_DAYS, store.read(TOUCHED_DAYS).limit(0))
    store.save_cursor("fct_reading_sessions.complete", loaded["reading_sessions"])
    store.save_cursor("fct_reviews.complete", loaded["reviews"])
    fact = fact.drop(DATE_PART)

    reviews_fact, tx = _fact(store, "fct_reviews"), store.read("fct_transactions")

    store.write("book_performance", models.book_performance(dim_books_df, fact, reviews_fact))
    store.write("user_stats", models.user_stats(dim_users_df, fact, reviews_fact, tx, as_of))
    for name in ["fct_reading_sessions", "fct_reviews", "fct_transactions", "daily_book_stats",
                 "daily_user_stats", "book_performance", "user_stats"]:
        written.append((name, store.read(name).count()))
    tables = {n: (_fact(store, n)) for n in [
        *HOURLY_FEEDS, "fct_reading_sessions", "fct_reviews", "fct_transactions",
        "book_performance", "user_stats", "dim_users", "dim_books", "dim_date", "subscriptions",
        "users", "books"]}
    tables["daily_book_stats"] = read_rollup(store, "daily_book_stats", BOOK_DAY_COLUMNS)
    tables["daily_user_stats"] = read_rollup(store, "daily_user_stats", USER_DAY_COLUMNS)
    store.write("check_report_hourly", checks.suite(tables))
    return _counts(spark, written)


def create_raw_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create the seven typed raw tables where absent (existing ones keep their
    rows) and list their declared columns: table_name, column_name, position,
    data_type."""
    rows = []
    for name, spec in schemas.FEEDS.items():
        store.create_if_absent(name, spec.schema)
        for i, f in enumerate(store.read(name).schema.fields, start=1):
            rows.append((name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def load_seeds(spark: SparkSession, lookups: FeedReader, store: TableStore) -> DataFrame:
    """Overwrite the four lookup tables with their typed input and list every
    loaded key: table_name, key_value."""
    parts = []
    for name, schema in schemas.LOOKUPS.items():
        store.write(name, lookups(name))
        first = schema.fields[0].name
        parts.append(store.read(name).select(F.lit(name).alias("table_name"),
                                             F.col(first).cast("string").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_all(spark: SparkSession, feeds: FeedReader, store: TableStore) -> DataFrame:
    """Load every raw feed from its saved cursor and return the saved cursors:
    table_name, cursor (dates at midnight)."""
    rows = []
    for name, spec in schemas.FEEDS.items():
        load_feed(spark, store, feeds(name), spec)
        saved = store.read_cursor(name)
        rows.append((name, dt.datetime.fromisoformat(saved) if saved else None))
    return spark.createDataFrame(rows, "table_name string, cursor timestamp_ntz")


def publish_staging_views(spark: SparkSession, store: TableStore) -> DataFrame:
    """Publish a view ``stg_<table>`` over each stored raw table and lookup, led by its
    surrogate key, and read every one: view_name, key_column, column_count, row_count,
    distinct_keys."""
    parts = []
    for name, key in checks.STAGED_KEYS.items():
        store.publish_view(name, f"stg_{name}", lambda df, n=name: checks.staged({n: df})[f"stg_{n}"])
        view = spark.table(f"stg_{name}")
        parts.append(view.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
                     .select(F.lit(f"stg_{name}").alias("view_name"), F.lit(key).alias("key_column"),
                             F.lit(len(view.columns)).cast("bigint").alias("column_count"),
                             "row_count", "distinct_keys"))
    return union_all(parts)


def quarantine_sessions(spark: SparkSession, feed: DataFrame, store: TableStore) -> DataFrame:
    """Validate a sessions feed batch against the stored users and books: rows
    breaking a rule go to ``reading_sessions_quarantine`` with their reasons,
    and only passing rows load into ``reading_sessions``. Returns the
    quarantined rows as stored."""
    from lectern.plans.validation import split_sessions
    spec = schemas.FEEDS["reading_sessions"]
    valid, bad = split_sessions(feed, store.read("users"), store.read("books"))
    store.append("reading_sessions_quarantine", bad)
    merge_insert(store, spec, inc.after_cursor(valid, spec.cursor, schemas.INITIAL_CURSOR))
    return store.read("reading_sessions_quarantine")
