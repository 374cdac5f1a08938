"""One function per job, each taking ``(spark, data_dir)`` and returning a
DataFrame. ``data_dir`` is a folder holding one Parquet table per feed and
lookup (``users.parquet``, ``reading_sessions.parquet``, ...)."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions import surrogate_key
from lectern.operators import incremental as inc
from lectern.config import checkpoint_root, scratch_folder
from lectern.plans import analytics, billing, checks, erasure, history, learning, models, readers, refresh, reports
from lectern.sources.store import TableStore
from lectern.plans.loads import Sources
from lectern.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ loads

def _loaded(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a feed into a new warehouse folder: the typed table is created, the feed
    applied and its largest cursor saved. Returns the stored table."""
    store, spec = _fresh_store(spark, f"load-{name}"), schemas.FEEDS[name]
    checkpoint_root(spark)
    refresh.load_feed(spark, store, Sources(spark, data_dir).feed(name), spec)
    return store.read(name).select(*spec.columns)


def load_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors feed loaded into a new table (cursor added_at)."""
    return _loaded(spark, data_dir, "authors")


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books feed loaded into a new table (cursor added_to_platform_at)."""
    return _loaded(spark, data_dir, "books")


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users feed loaded into a new table (cursor last_change_at)."""
    return _loaded(spark, data_dir, "users")


def load_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions feed loaded into a new table (cursor last_change_at)."""
    return _loaded(spark, data_dir, "subscriptions")


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments feed loaded into a new table; only status and cursor change."""
    return _loaded(spark, data_dir, "payments")


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions feed inserted into a new table; first write wins."""
    return _loaded(spark, data_dir, "reading_sessions")


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews feed inserted into a new table; first write wins."""
    return _loaded(spark, data_dir, "reviews")


def conform_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The books feed with exactly the declared columns and types."""
    return Sources(spark, data_dir).feed("books")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every distinct natural id of the seven feeds."""
    src = Sources(spark, data_dir)
    parts = []
    for name, spec in schemas.FEEDS.items():
        ids = src.raw(name).select(F.col(spec.key).alias("natural_id")) \
            .where(F.col("natural_id").isNotNull()).distinct()
        parts.append(ids.select(F.lit(name).alias("table_name"), "natural_id",
                                surrogate_key("natural_id").alias("sk")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate key of every lookup row's first column."""
    src = Sources(spark, data_dir)
    parts = []
    for name, schema in schemas.LOOKUPS.items():
        first = schema.fields[0].name
        parts.append(src.lookup(name).select(
            F.lit(name).alias("table_name"), F.col(first).alias("key_value"),
            surrogate_key(first).alias("sk")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- dimensions, facts

def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension."""
    return Warehouse(spark, data_dir).dim_users


def dim_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of every user with the dates it held, written as a new table."""
    checkpoint_root(spark)
    store = _fresh_store(spark, "user-history")
    history.update_history(store, Sources(spark, data_dir).feed("users"))
    return store.read(history.HISTORY)


def dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author dimension with book counts."""
    return Warehouse(spark, data_dir).dim_authors


def dim_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book dimension with author name and nationality."""
    return Warehouse(spark, data_dir).dim_books


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar 2019-2030; logs fact dates that find no calendar day."""
    src = Sources(spark, data_dir)
    outside = models.dates_outside_calendar({
        "reading_sessions.started_at": src.sessions.select("started_at"),
        "reviews.created_at": src.reviews.select("created_at"),
        "subscriptions.started_at": src.subscriptions.select("started_at"),
        "subscriptions.ended_at": src.subscriptions.select("ended_at"),
    })
    for row in outside.collect():
        if row.outside_rows:
            log.warning("%d %s values lie outside the calendar", row.outside_rows,
                        row.source_column)
    return Warehouse(spark, data_dir).dim_date


def fct_reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact, stored by start date."""
    fact, store = Warehouse(spark, data_dir).fct_reading_sessions, _fresh_store(spark, "sessions")
    refresh.write_fact(store, "fct_reading_sessions", fact, "started_at")
    return store.read("fct_reading_sessions").select(*fact.columns)


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fact, stored by creation date."""
    fact, store = Warehouse(spark, data_dir).fct_reviews, _fresh_store(spark, "reviews")
    refresh.write_fact(store, "fct_reviews", fact, "created_at")
    return store.read("fct_reviews").select(*fact.columns)


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction fact."""
    return Warehouse(spark, data_dir).fct_transactions


def daily_book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-book rollup, stored by day."""
    store = _fresh_store(spark, "book-days")
    refresh.recompute_days(store, "daily_book_stats", models.daily_book_stats,
                           Warehouse(spark, data_dir).fct_reading_sessions, [])
    return refresh.read_rollup(store, "daily_book_stats", refresh.BOOK_DAY_COLUMNS)


def daily_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-user rollup, stored by day."""
    store = _fresh_store(spark, "user-days")
    refresh.recompute_days(store, "daily_user_stats", models.daily_user_stats,
                           Warehouse(spark, data_dir).fct_reading_sessions, [])
    return refresh.read_rollup(store, "daily_user_stats", refresh.USER_DAY_COLUMNS)


def book_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book wide mart."""
    return Warehouse(spark, data_dir).book_performance


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user wide mart as of 2025-02-01."""
    return Warehouse(spark, data_dir).user_stats


# ---------------------------------------------------------------- reports

def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of three dimensions and three facts."""
    w = Warehouse(spark, data_dir)
    return reports.report_row_counts({
        "dim_users": w.dim_users, "dim_authors": w.dim_authors, "dim_books": w.dim_books,
        "fct_reading_sessions": w.fct_reading_sessions, "fct_reviews": w.fct_reviews,
        "fct_transactions": w.fct_transactions})


def report_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten active users with the best revenue rank."""
    return reports.report_top_users(Warehouse(spark, data_dir).user_stats)


def report_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre summary over available books."""
    w = Warehouse(spark, data_dir)
    return reports.report_genres(w.src.lookup("genres"), w.book_performance)


def report_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful revenue per billing month and plan with its share of the total."""
    return reports.report_monthly_revenue(Warehouse(spark, data_dir).fct_transactions)


# --------------------------------------------------------------- analytics

def monthly_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers, sessions and pages per month."""
    return analytics.monthly_active_readers(Sources(spark, data_dir).sessions)


def daily_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct readers and the trailing seven-day distinct count."""
    return analytics.daily_active_readers(Sources(spark, data_dir).sessions)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention of signup cohorts."""
    src = Sources(spark, data_dir)
    return analytics.signup_cohort_retention(src.users, src.sessions)


def subscription_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ended subscriptions per month, plan and reason."""
    return analytics.subscription_churn_by_month(Sources(spark, data_dir).subscriptions)


def active_subscriptions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions active at 2024-12-31 23:59:59 per plan."""
    return analytics.active_subscriptions_as_of(Sources(spark, data_dir).subscriptions)


def monthly_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-price MRR per month start and plan."""
    return analytics.monthly_recurring_revenue(Sources(spark, data_dir).subscriptions)


def payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per payment month and method."""
    return analytics.payment_failure_rates(Sources(spark, data_dir).payments)


def refund_rates_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected and refunded amounts per plan."""
    src = Sources(spark, data_dir)
    return analytics.refund_rates_by_plan(src.payments, src.subscriptions)


def genre_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per genre and month as a share of the month."""
    src = Sources(spark, data_dir)
    return analytics.genre_monthly_share(src.sessions, src.books)


def author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-author reach and ratings."""
    w = Warehouse(spark, data_dir)
    return analytics.author_performance(w.dim_authors, w.book_performance, w.src.sessions,
                                        w.src.books, w.src.reviews)


def language_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading per book language."""
    src = Sources(spark, data_dir)
    return analytics.language_engagement(src.sessions, src.books, src.lookup("languages"))


def reading_sessions_by_genre_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, readers, books and pages per book genre and reader country."""
    src = Sources(spark, data_dir)
    return analytics.reading_sessions_by_genre_and_country(
        src.sessions, src.books, src.users, src.lookup("genres"), src.lookup("country_codes"))


def subscription_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments collected, failed and refunded per subscription while it ran."""
    src = Sources(spark, data_dir)
    return analytics.subscription_lifecycle(src.subscriptions, src.payments)


def country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading and revenue per user country."""
    w = Warehouse(spark, data_dir)
    return analytics.country_engagement(w.user_stats, w.src.lookup("country_codes"))


def device_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, readers and minutes per day and device."""
    return analytics.device_usage_by_day(Warehouse(spark, data_dir).fct_reading_sessions)


def book_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book reader funnel."""
    return analytics.book_completion_funnel(Sources(spark, data_dir).sessions)


def reading_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive reading days per user."""
    return analytics.reading_streaks(Sources(spark, data_dir).sessions)


def time_to_first_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to first read per signup month."""
    src = Sources(spark, data_dir)
    return analytics.time_to_first_read(src.users, src.sessions)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-book rating histogram."""
    return analytics.rating_distribution(Sources(spark, data_dir).reviews)


def revenue_by_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful payments per user country and currency."""
    src = Sources(spark, data_dir)
    return analytics.revenue_by_country_currency(src.payments, src.users)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan changes between consecutive subscriptions."""
    return analytics.plan_transitions(Sources(spark, data_dir).subscriptions)


def new_book_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and readers in each book's first week."""
    src = Sources(spark, data_dir)
    return analytics.new_book_first_week(src.books, src.sessions)


def session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute boundaries per session and days since signup."""
    src = Sources(spark, data_dir)
    return analytics.session_minutes(src.sessions, src.users)


def reviews_without_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by users who never read the book."""
    src = Sources(spark, data_dir)
    return analytics.reviews_without_reading(src.reviews, src.sessions)


def paid_subscriptions_without_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-plan subscriptions with no payment."""
    src = Sources(spark, data_dir)
    return analytics.paid_subscriptions_without_payment(src.subscriptions, src.payments)


# ---------------------------------------------------------------- billing

def plan_book_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books read per reader and month against the allowance of the plan held."""
    src = Sources(spark, data_dir)
    return billing.plan_book_allowance(src.sessions, src.subscriptions, src.lookup("subscription_types"))


def unpaid_subscription_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that paid subscriptions ran without a successful payment, up to 2025-01-31."""
    src = Sources(spark, data_dir)
    return billing.unpaid_subscription_gaps(src.subscriptions, src.payments)


def author_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue divided over authors by the pages that payers read."""
    src = Sources(spark, data_dir)
    return billing.author_revenue_shares(src.payments, src.sessions, src.books)


def deferred_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue billed, earned and still deferred per month and currency."""
    return billing.deferred_revenue(Sources(spark, data_dir).payments)


# ---------------------------------------------------------------- readers

def peak_concurrent_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users reading at once on each day, and when."""
    return readers.peak_concurrent_readers(Sources(spark, data_dir).sessions)


def genre_preference_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who chose each genre against users who read it."""
    src = Sources(spark, data_dir)
    return readers.genre_preference_uptake(src.users, src.sessions, src.books, src.lookup("genres"))


# ----------------------------------------------------------------- checks

_FEED_NAMES = list(schemas.FEEDS)


def dq_unique_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids in each feed as delivered."""
    src = Sources(spark, data_dir)
    return checks.unique_report({n: src.raw(n) for n in _FEED_NAMES})


def dq_not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every feed column."""
    src = Sources(spark, data_dir)
    return checks.not_null_report({n: src.raw(n) for n in _FEED_NAMES})


def dq_accepted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the declared lists in the loaded tables."""
    src = Sources(spark, data_dir)
    return checks.accepted_values_report({n: src.loaded(n) for n in _FEED_NAMES})


def dq_relationships_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan foreign keys in the loaded tables."""
    src = Sources(spark, data_dir)
    tables = {n: src.loaded(n) for n in _FEED_NAMES}
    tables["genres"] = src.lookup("genres")
    return checks.relationships_report(tables)


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks over the loaded and built tables, each of which is computed
    and stored once."""
    src, store = Sources(spark, data_dir), _fresh_store(spark, "checked")

    def kept(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df)
        return store.read(name)

    t = {n: kept(n, src.loaded(n)) for n in _FEED_NAMES}
    t |= {n: src.lookup(n) for n in schemas.LOOKUPS}
    t["dim_users"] = kept("dim_users", models.dim_users(t["users"]))
    t["dim_authors"] = kept("dim_authors", models.dim_authors(t["authors"], t["books"]))
    t["dim_books"] = kept("dim_books", models.dim_books(t["books"], t["authors"]))
    t["dim_date"] = models.dim_date(spark)
    dims = t["dim_users"], t["dim_books"]
    sessions = kept("fct_reading_sessions", models.fct_reading_sessions(t["reading_sessions"], *dims))
    reviews = kept("fct_reviews", models.fct_reviews(t["reviews"], *dims))
    payments = kept("fct_transactions", models.fct_transactions(t["subscriptions"], t["payments"], dims[0]))
    t |= {"fct_reading_sessions": sessions, "fct_reviews": reviews, "fct_transactions": payments}
    for name, df in {"daily_book_stats": models.daily_book_stats(sessions),
                     "daily_user_stats": models.daily_user_stats(sessions),
                     "book_performance": models.book_performance(dims[1], sessions, reviews),
                     "user_stats": models.user_stats(dims[0], sessions, reviews, payments)}.items():
        t[name] = kept(name, df)
    return checks.suite(t)


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null dimension and calendar keys per fact."""
    w = Warehouse(spark, data_dir)
    specs = [("fct_reading_sessions", w.fct_reading_sessions,
              ["user_sk", "book_sk", "start_date_fk"]),
             ("fct_reviews", w.fct_reviews, ["user_sk", "book_sk", "created_at_date_fk"]),
             ("fct_transactions", w.fct_transactions, ["user_sk", "start_date_sk"])]
    from lectern.operators.quality import null_counts, union_all
    return union_all([null_counts(df, cols).select(F.lit(name).alias("fact_name"),
                                                   "column_name", "null_rows")
                      for name, df, cols in specs])


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sessions feed into a new warehouse folder: failing rows are
    quarantined with their reasons, passing rows load. Returns the quarantine."""
    src = Sources(spark, data_dir)
    store = _fresh_store(spark, "validated")
    store.write("users", src.users)
    store.write("books", src.books)
    bad = refresh.quarantine_sessions(spark, src.feed("reading_sessions"), store)
    return bad.select("session_id", "reasons")


# ------------------------------------------------------ incremental reads

def read_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users feed rows changed after 2024-06-30."""
    return inc.after_cursor(Sources(spark, data_dir).feed("users"), "last_change_at",
                            "2024-06-30")


def sessions_after_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded sessions later than a target holding those before 2024-07-01."""
    s = Sources(spark, data_dir).sessions
    target = s.where(F.col("started_at") < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz"))
    return inc.after_high_water(s, target, "started_at", "started_at")


# ------------------------------------------------- stored warehouse jobs

def _fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_folder(spark, purpose))


def create_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed raw tables that a warehouse folder lacks, beside the authors and
    reviews that it has loaded already; list the columns of all."""
    checkpoint_root(spark)
    src, store = Sources(spark, data_dir), _fresh_store(spark, "raw-tables")
    for name in ("authors", "reviews"):
        refresh.load_feed(spark, store, src.feed(name), schemas.FEEDS[name])
    return refresh.create_raw_tables(spark, store)


def load_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the four lookups into a new warehouse folder; list their keys."""
    src = Sources(spark, data_dir)
    return refresh.load_seeds(spark, src.lookup, _fresh_store(spark, "seeds"))


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and lookups into a new warehouse folder and publish their staging
    views; one row per view, read through it."""
    checkpoint_root(spark)
    src, store = Sources(spark, data_dir), _fresh_store(spark, "views")
    refresh.load_all(spark, src.feed, store)
    refresh.load_seeds(spark, src.lookup, store)
    return refresh.publish_staging_views(spark, store)


def load_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven feeds into a new warehouse folder; return saved cursors."""
    src = Sources(spark, data_dir)
    return refresh.load_all(spark, src.feed, _fresh_store(spark, "cursors"))


def refresh_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """First daily refresh into a new warehouse folder; rows per written table."""
    src = Sources(spark, data_dir)
    return refresh.refresh_daily(spark, src.feed, src.lookup, _fresh_store(spark, "daily"))


def refresh_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily then hourly refresh into a new warehouse folder; rows per table
    written by the hourly job."""
    src = Sources(spark, data_dir)
    store = _fresh_store(spark, "hourly")
    refresh.refresh_daily(spark, src.feed, src.lookup, store)
    return refresh.refresh_hourly(spark, src.feed, store)


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds that name users into a new warehouse folder and erase the soft-deleted
    ones; rows removed and left per table."""
    checkpoint_root(spark)
    src, store = Sources(spark, data_dir), _fresh_store(spark, "erasure")
    for name in erasure.RAW:
        refresh.load_feed(spark, store, src.feed(name), schemas.FEEDS[name])
    return erasure.erase_deleted_users(store)


# -------------------------------------------- pairs, graphs and sketches

def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping session pairs per user."""
    checkpoint_root(spark)
    return analytics.overlapping_sessions(Sources(spark, data_dir).sessions)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked by normalised email or username."""
    checkpoint_root(spark)
    return analytics.duplicate_accounts(Sources(spark, data_dir).users)


def book_pair_co_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book pairs with two or more shared readers."""
    checkpoint_root(spark)
    return analytics.book_pair_co_readers(Sources(spark, data_dir).sessions)


def book_co_reading_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of books on the co-reading graph."""
    checkpoint_root(spark)
    return analytics.book_co_reading_rank(Sources(spark, data_dir).sessions)


def approx_daily_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct readers per day and book-day."""
    checkpoint_root(spark)
    return analytics.approx_daily_unique_readers(Sources(spark, data_dir).sessions)


def approx_session_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate session-minute percentiles per device."""
    return analytics.approx_session_minutes_quantiles(
        Warehouse(spark, data_dir).fct_reading_sessions)


def approx_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books with at least one percent of sessions."""
    return analytics.approx_top_books(Sources(spark, data_dir).sessions)


# ---------------------------------------------------------------- learning

def subscription_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of held-out subscriptions active on 2024-07-01."""
    src = Sources(spark, data_dir)
    f = learning.churn_features(src.subscriptions, src.users, src.sessions, src.reviews,
                                src.payments)
    return learning.churn_model(f)


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of reviews written from 2024-11-01."""
    src = Sources(spark, data_dir)
    return learning.rating_predictions(src.reviews)


def book_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten unread, available books per reader."""
    checkpoint_root(spark)
    src = Sources(spark, data_dir)
    return learning.recommendations(src.sessions, src.reviews, src.books, src.users)


def reader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader segments by behaviour."""
    w = Warehouse(spark, data_dir)
    return learning.reader_segments(w.user_stats, w.src.subscriptions)
