"""Dimensions, facts, daily rollups and wide marts of the warehouse.

Each builder takes DataFrames and returns a DataFrame. Joins to dimensions are
left joins on the natural id so fact rows with unknown ids stay (with NULL
keys). Aggregates are computed before joining so no join fans out.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.config import checkpoint_root
from lectern.functions import (
    CALENDAR_END,
    CALENDAR_START,
    calendar_key,
    day_of_week_sunday0,
    exact_money_sum,
    minute_boundaries,
    packed_key,
    ratio,
    round2,
    surrogate_key,
    unpacked_key,
)
from lectern.operators.relational import attach_metrics, dense_ranks_desc

DEFAULT_AS_OF = dt.date(2025, 2, 1)


def with_key(df: DataFrame, id_col: str, sk_name: str) -> DataFrame:
    """Put a surrogate key of ``id_col`` before all columns (staging)."""
    return df.select(surrogate_key(id_col).alias(sk_name), *df.columns)


# ---------------------------------------------------------------- dimensions

def dim_users(users: DataFrame) -> DataFrame:
    """Every loaded user, soft-deleted ones included."""
    return with_key(users, "user_id", "user_sk")


def dim_authors(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Authors with the number of their loaded books, available or not."""
    counts = books.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.count(F.lit(1)).alias("total_books"))
    staged = with_key(authors, "author_id", "author_sk")
    return attach_metrics(staged, [counts], "author_id", zero_cols=["total_books"])


def dim_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books with their author's name and nationality (NULL when unknown)."""
    a = authors.select("author_id", F.col("name").alias("author_name"),
                       F.col("nationality").alias("author_nationality"))
    staged = with_key(books, "book_id", "book_sk")
    return staged.join(a, "author_id", "left").select(*staged.columns, "author_name",
                                                      "author_nationality")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from start to end inclusive."""
    n = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, n, numPartitions=1).select(d.alias("d"))
    return days.select(
        F.col("d").cast("timestamp_ntz").alias("date_key"),
        F.date_format("d", "yyyy-MM-dd").alias("full_date"),
        day_of_week_sunday0("d").alias("day_of_week_num"),
        F.weekofyear("d").cast("bigint").alias("week_num"),
        F.month("d").cast("bigint").alias("month_num"),
        F.quarter("d").cast("bigint").alias("quarter_num"),
        F.year("d").cast("bigint").alias("year"),
        (F.dayofweek("d").between(2, 6)).alias("is_weekday"),
    )


def dates_outside_calendar(columns: dict[str, DataFrame]) -> DataFrame:
    """Count fact dates that find no calendar day, per source column.

    ``columns`` maps a label like 'reading_sessions.started_at' to a one-column
    DataFrame of that column.
    """
    parts = []
    for label, df in columns.items():
        c = F.col(df.columns[0])
        parts.append(df.where(c.isNotNull() & calendar_key(c).isNull())
                     .agg(F.count(F.lit(1)).alias("outside_rows"))
                     .select(F.lit(label).alias("source_column"), "outside_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------- facts

def _dim_key(dim: DataFrame, id_col: str, sk: str) -> DataFrame:
    return dim.select(id_col, sk)


def _with_dim_keys(rows: DataFrame, dim_users_df: DataFrame, dim_books_df: DataFrame) -> DataFrame:
    """``rows`` with the keys of their users and books; unknown ones get none. A dimension's
    key is the surrogate key of its id, so the joins only tell which ids are known, and
    the long keys are not shuffled."""
    known = {"user_id": dim_users_df, "book_id": dim_books_df}
    for col, dim in known.items():
        rows = rows.join(dim.select(col, F.lit(True).alias(f"_{col}")), col, "left")
    return rows.withColumns({sk: F.when(F.col(f"_{col}"), surrogate_key(col))
                             for col, sk in (("user_id", "user_sk"), ("book_id", "book_sk"))})


def fct_reading_sessions(sessions: DataFrame, dim_users_df: DataFrame,
                         dim_books_df: DataFrame) -> DataFrame:
    """One row per loaded session with user, book and calendar keys and the
    signed duration in minute boundaries."""
    j = _with_dim_keys(sessions, dim_users_df, dim_books_df)
    return j.select(
        surrogate_key("session_id").alias("session_sk"),
        "session_id", "book_sk", "user_sk",
        calendar_key("started_at").alias("start_date_fk"),
        "started_at", "ended_at",
        minute_boundaries("started_at", "ended_at").alias("session_duration_min"),
        "pages_read", "completion_pct", "device_type",
    )


def fct_reviews(reviews: DataFrame, dim_users_df: DataFrame,
                dim_books_df: DataFrame) -> DataFrame:
    """One row per loaded review with user, book and calendar keys."""
    j = _with_dim_keys(reviews, dim_users_df, dim_books_df)
    return j.select(
        surrogate_key("review_id").alias("review_sk"),
        "review_id", "user_sk", "book_sk",
        calendar_key("created_at").alias("created_at_date_fk"),
        "created_at", "rating", "review_text", "is_verified_reader",
    )


def fct_transactions(subscriptions: DataFrame, payments: DataFrame,
                     dim_users_df: DataFrame) -> DataFrame:
    """One row per payment of a loaded subscription, plus one 'free' row for a
    subscription without payments; payments of unknown subscriptions drop."""
    p = payments.select(
        "subscription_id", "payment_id", F.col("status").alias("_status"),
        F.col("amount").alias("payment_amount"),
        F.col("currency").alias("payment_currency"),
        F.col("payment_method").alias("_p_method"),
        "billing_period_start", "billing_period_end")
    s = subscriptions.drop("payment_method")
    j = (s.join(p, "subscription_id", "left")
         .join(_dim_key(dim_users_df, "user_id", "user_sk"), "user_id", "left"))
    return j.select(
        surrogate_key(surrogate_key("subscription_id"),
                      surrogate_key("payment_id")).alias("transaction_sk"),
        "subscription_id", "payment_id", "user_sk",
        calendar_key("started_at").alias("start_date_sk"),
        calendar_key("ended_at").alias("end_date_sk"),
        "started_at", "plan_type",
        F.col("price").alias("plan_price"),
        "renewal_type",
        F.col("is_active").alias("subs_is_active"),
        F.col("cancel_reason").alias("subs_cancel_reason"),
        F.coalesce(F.col("_status"), F.lit("free")).alias("payment_status"),
        "payment_amount", "payment_currency",
        F.col("_p_method").alias("payment_method"),
        "billing_period_start", "billing_period_end",
    )


# ------------------------------------------------------------ daily rollups

def _packed(fct_sessions: DataFrame) -> DataFrame:
    """The session fact with its user and book keys packed."""
    return fct_sessions.withColumns({k: packed_key(k) for k in ("user_sk", "book_sk")})


def daily_book_stats(fct_sessions: DataFrame) -> DataFrame:
    """Sessions, distinct readers and pages per book and start date."""
    g = (_packed(fct_sessions).withColumn("session_date", F.to_date("started_at"))
         .groupBy("book_sk", "session_date")
         .agg(F.count(F.lit(1)).alias("total_sessions"),
              F.count_distinct("user_sk").alias("unique_readers"),
              F.sum("pages_read").alias("total_pages_read"))
         .withColumn("book_sk", unpacked_key("book_sk")))
    return g.select(surrogate_key("book_sk", "session_date").alias("book_dstat_sk"),
                    "book_sk", "session_date", "total_sessions", "unique_readers",
                    "total_pages_read")


def daily_user_stats(fct_sessions: DataFrame) -> DataFrame:
    """Sessions, pages and minutes per user and start date; a session crossing
    midnight counts wholly on its start day."""
    g = (_packed(fct_sessions).withColumn("session_date", F.to_date("started_at"))
         .groupBy("user_sk", "session_date")
         .agg(F.count(F.lit(1)).alias("total_sessions"),
              F.sum("pages_read").alias("total_pages_read"),
              F.sum("session_duration_min").alias("total_min_spent"))
         .withColumn("user_sk", unpacked_key("user_sk")))
    return g.select(surrogate_key("user_sk", "session_date").alias("user_dstat_sk"),
                    "user_sk", "session_date", "total_sessions", "total_pages_read",
                    "total_min_spent")


# --------------------------------------------------------------- wide marts

def _sum_and_count(*measures: str) -> list[Column]:
    """What ``_mean`` needs of each measure."""
    return [f(m).alias(f"_{name}_{m}") for m in measures for name, f in (("sum", F.sum), ("count", F.count))]


def _mean(measure: str) -> Column:
    """Mean of a measure over groups that hold its sum and count."""
    return F.try_divide(F.sum(f"_sum_{measure}").cast("double"), F.sum(f"_count_{measure}"))


def book_measures(dim_books_df: DataFrame, fct_sessions: DataFrame,
                  fct_reviews_df: DataFrame) -> DataFrame:
    """Reach, completion and review measures per book. Sessions are summed per
    (book, user) first: one pass gives the distinct counts and the other measures,
    without copying session rows."""
    s = fct_sessions.where(F.col("book_sk").isNotNull())
    per_reader = s.groupBy("book_sk", "user_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("completion_pct") == 100).alias("_finished"),
        *_sum_and_count("completion_pct", "pages_read"))
    reach = per_reader.groupBy("book_sk").agg(
        F.count("user_sk").alias("total_readers"), F.sum("_n").alias("total_sessions"),
        _mean("completion_pct").alias("avg_completion_pct"),
        F.count(F.when(F.col("_finished") & F.col("user_sk").isNotNull(), True)).alias("_done"),
        _mean("pages_read").alias("avg_pages_per_session"))
    reach = reach.select(
        "book_sk", "total_readers", "total_sessions", "avg_completion_pct",
        round2(ratio("_done", "total_readers")).alias("completion_rate"),
        "avg_pages_per_session")
    r = fct_reviews_df.where(F.col("book_sk").isNotNull())
    social = r.groupBy("book_sk").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        (round2(ratio(F.count(F.when(F.col("is_verified_reader"), True)),
                      F.count(F.lit(1)))) * F.lit(100.0)).alias("verified_review_rate"))
    joined = attach_metrics(dim_books_df, [reach, social], "book_sk",
                            zero_cols=["total_readers", "total_sessions", "total_reviews"])
    return joined.select(
        *dim_books_df.columns, "total_readers", "total_sessions", "avg_completion_pct",
        "completion_rate", "avg_pages_per_session", "total_reviews", "avg_rating",
        "verified_review_rate")


def book_performance(dim_books_df: DataFrame, fct_sessions: DataFrame,
                     fct_reviews_df: DataFrame) -> DataFrame:
    """The measures of every book, with the means of its genre. The measured books
    are checkpointed, so the means, a small aggregate joined back, don't compute them
    again."""
    checkpoint_root(dim_books_df.sparkSession)
    joined = book_measures(dim_books_df, fct_sessions, fct_reviews_df).checkpoint(eager=True)
    genre = joined.groupBy("genre_id").agg(
        F.avg("avg_rating").alias("genre_avg_rating"),
        F.avg("completion_rate").alias("genre_avg_completion_rate"))
    out = joined.alias("b").join(genre.alias("g"),
                                 F.col("b.genre_id").eqNullSafe(F.col("g.genre_id")), "left")
    return out.select("b.*", "g.genre_avg_rating", "g.genre_avg_completion_rate")


def user_measures(dim_users_df: DataFrame, fct_sessions: DataFrame,
                  fct_reviews_df: DataFrame, fct_transactions_df: DataFrame,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Engagement, recency, review and revenue measures per user. Sessions are
    summed per (user, book) first, which counts distinct books without copying
    session rows."""
    s = fct_sessions.where(F.col("user_sk").isNotNull())
    per_book = s.groupBy("user_sk", "book_sk").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("completion_pct") == 100).alias("_finished"),
        F.max("started_at").alias("_last"),
        *_sum_and_count("pages_read", "session_duration_min", "completion_pct"))
    engagement = per_book.groupBy("user_sk").agg(
        F.sum("_n").alias("total_sessions"),
        F.sum("_sum_pages_read").alias("total_pages_read"),
        _mean("session_duration_min").alias("avg_session_duration_min"),
        _mean("completion_pct").alias("avg_completion_pct"),
        F.count("book_sk").alias("books_started"),
        F.count(F.when(F.col("_finished") & F.col("book_sk").isNotNull(), True)).alias("books_completed"),
        F.datediff(F.lit(as_of), F.to_date(F.max("_last"))).cast("bigint")
        .alias("days_since_last_session"))
    rv = fct_reviews_df.where(F.col("user_sk").isNotNull()).groupBy("user_sk").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("rating").alias("avg_rating_given"))
    t = fct_transactions_df.where(F.col("user_sk").isNotNull())
    revenue = t.groupBy("user_sk").agg(
        exact_money_sum("payment_amount").alias("lifetime_payments"),
        F.datediff(F.to_date(F.max("started_at")), F.to_date(F.min("started_at")))
        .cast("bigint").alias("tenure_as_paying_user"),
        F.count(F.when(F.col("payment_status") == "failed", True)).alias("total_failed_payments"))
    base = dim_users_df.select("user_sk", "user_id", "country_code", "signup_at",
                               "birth_year", "preferred_genres", "device_type",
                               "is_active", "deleted_at")
    joined = attach_metrics(base, [engagement, rv, revenue], "user_sk",
                            zero_cols=["total_sessions", "total_pages_read", "books_started",
                                       "books_completed", "total_reviews",
                                       "total_failed_payments"])
    joined = joined.withColumn(
        "lifetime_payments", F.coalesce(F.col("lifetime_payments"), F.lit(0.0)))
    return joined.select(
        *base.columns, "total_sessions", "total_pages_read", "avg_session_duration_min",
        "avg_completion_pct", "books_started", "books_completed",
        "days_since_last_session", "total_reviews", "avg_rating_given",
        "lifetime_payments", "tenure_as_paying_user", "total_failed_payments")


def user_stats(dim_users_df: DataFrame, fct_sessions: DataFrame,
               fct_reviews_df: DataFrame, fct_transactions_df: DataFrame,
               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The measures of every user, with dense ranks over all users."""
    measured = user_measures(dim_users_df, fct_sessions, fct_reviews_df, fct_transactions_df, as_of)
    ranked = dense_ranks_desc(measured, {"total_pages_read": "pages_read_rank",
                                       "books_completed": "books_completed_rank",
                                       "lifetime_payments": "revenue_rank"})
    return ranked.select(*measured.columns, "pages_read_rank", "books_completed_rank", "revenue_rank")
