"""Engagement, content and revenue analyses over the loaded tables and facts.

Distinct counts over rolling windows or month ranges are computed by expanding
each (entity, day) pair to the bounded set of periods it belongs to and then
aggregating, so nothing relies on a global window or an unbounded group.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import exact_money_sum, minute_boundaries, month_start, ratio, wall_clock
from lectern.operators.relational import attach_metrics, share_of_total


def monthly_active_readers(sessions: DataFrame) -> DataFrame:
    """Distinct readers, sessions and pages per month of session start."""
    s = sessions.where(F.col("started_at").isNotNull())
    return s.groupBy(month_start("started_at").alias("month")).agg(
        F.count_distinct("user_id").alias("active_readers"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pages_read").alias("pages"))


def daily_active_readers(sessions: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct readers per day, and over that day and the six before it.

    Each distinct (reader, day) is expanded to the ``window_days`` days whose
    trailing window contains it, then counted distinct per day: an exact
    rolling distinct count with a fixed 7x expansion and no per-reader state.
    """
    ud = (sessions.where(F.col("started_at").isNotNull() & F.col("user_id").isNotNull())
          .select("user_id", F.to_date("started_at").alias("day")).distinct())
    daily = ud.groupBy("day").agg(F.count(F.lit(1)).alias("active_readers"))
    spread = ud.select("user_id", F.explode(F.sequence(
        F.col("day"), F.date_add("day", window_days - 1))).alias("day"))
    weekly = spread.groupBy("day").agg(F.count_distinct("user_id").alias("weekly_readers"))
    return daily.join(weekly, "day", "left").select("day", "active_readers", "weekly_readers")


def signup_cohort_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of each signup-month cohort reading in each later month."""
    u = users.where(F.col("signup_at").isNotNull()).select(
        "user_id", month_start("signup_at").alias("cohort_month"))
    sizes = u.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (sessions.where(F.col("started_at").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", month_start("started_at").alias("m")).distinct())
    j = active.join(u, "user_id").where(F.col("m") >= F.col("cohort_month"))
    k = F.months_between("m", "cohort_month").cast("int")
    retained = j.groupBy("cohort_month", k.alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("retained_users"))
    out = retained.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since_signup", "cohort_size", "retained_users",
                      ratio("retained_users", "cohort_size").alias("retention_rate"))


def subscription_churn_by_month(subscriptions: DataFrame) -> DataFrame:
    """Ended subscriptions per month of end, plan and cancel reason."""
    s = subscriptions.where(F.col("ended_at").isNotNull()
                            & (F.col("is_active") == F.lit(False)))
    return s.groupBy(month_start("ended_at").alias("month"), "plan_type", "cancel_reason").agg(
        F.count(F.lit(1)).alias("ended_subscriptions"),
        F.count_distinct("user_id").alias("ended_users"))


def active_at(instant) -> "F.Column":
    """Started at or before ``instant`` and not ended by then."""
    t = wall_clock(instant) if not hasattr(instant, "_jc") else instant
    return (F.col("started_at") <= t) & (F.col("ended_at").isNull() | (F.col("ended_at") > t))


def active_subscriptions_as_of(subscriptions: DataFrame,
                               as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59)
                               ) -> DataFrame:
    """Subscriptions active at an instant, per plan."""
    s = subscriptions.where(active_at(as_of))
    return s.groupBy("plan_type").agg(
        F.count(F.lit(1)).alias("active_subscriptions"),
        F.count_distinct("user_id").alias("active_users"),
        exact_money_sum("price").alias("list_value"))


def monthly_recurring_revenue(subscriptions: DataFrame,
                              first: dt.date = dt.date(2021, 1, 1),
                              last: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """List price of subscriptions active at each month start, per plan.

    Each subscription expands to the month starts it covers (at most the span
    between ``first`` and ``last``), then a grouped sum adds them up.
    """
    s = subscriptions.where(F.col("started_at").isNotNull())
    st = F.col("started_at")
    m0 = F.trunc(F.to_date(st), "month")
    first_m = F.when(m0.cast("timestamp_ntz") >= st, m0).otherwise(F.add_months(m0, 1))
    first_m = F.greatest(first_m, F.lit(first))
    en = F.col("ended_at")
    e0 = F.trunc(F.to_date(en), "month")
    last_m = F.when(e0.cast("timestamp_ntz") < en, e0).otherwise(F.add_months(e0, -1))
    last_m = F.least(F.coalesce(last_m, F.lit(last)), F.lit(last))
    months = F.when(first_m <= last_m,
                    F.sequence(first_m, last_m, F.expr("INTERVAL 1 MONTH")))
    e = s.select("plan_type", "price", F.explode(months).alias("month"))
    return e.groupBy("month", "plan_type").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        exact_money_sum("price").alias("mrr"))


def payment_failure_rates(payments: DataFrame) -> DataFrame:
    """Attempts, failures and failure rate per month of payment and method."""
    p = payments.where(F.col("paid_at").isNotNull())
    g = p.groupBy(month_start("paid_at").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failed", True)).alias("failed"))
    return g.withColumn("failure_rate", ratio("failed", "attempts"))


def refund_rates_by_plan(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Collected and refunded amounts per plan, with the refund share."""
    j = payments.join(subscriptions.select("subscription_id", "plan_type"), "subscription_id")
    cents = F.col("amount").cast("decimal(18,2)")
    g = j.groupBy("plan_type").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "success", cents)),
                   F.lit(0).cast("decimal(18,2)")).alias("_c"),
        F.coalesce(F.sum(F.when(F.col("status") == "refunded", cents)),
                   F.lit(0).cast("decimal(18,2)")).alias("_r"))
    return g.select("plan_type", F.col("_c").cast("double").alias("collected"),
                    F.col("_r").cast("double").alias("refunded"),
                    ratio(F.col("_r"), F.col("_c") + F.col("_r")).alias("refund_share"))


def genre_monthly_share(sessions: DataFrame, books: DataFrame) -> DataFrame:
    """Sessions per genre and month as a percentage of the month's sessions."""
    s = sessions.where(F.col("started_at").isNotNull())
    j = s.join(books.select("book_id", "genre_id"), "book_id", "left")
    g = j.groupBy(month_start("started_at").alias("month"), "genre_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("readers"))
    return share_of_total(g, "sessions", "share_pct", partition=["month"])


def author_performance(dim_authors_df: DataFrame, book_performance_df: DataFrame,
                       sessions: DataFrame, books: DataFrame,
                       reviews: DataFrame) -> DataFrame:
    """Per-author reach and ratings. Readers are distinct over the author's
    books, so a reader of two books counts once."""
    ba = books.where(F.col("author_id").isNotNull()).select("book_id", "author_id")
    readers = (sessions.where(F.col("user_id").isNotNull()).join(ba, "book_id")
               .groupBy("author_id").agg(F.count_distinct("user_id").alias("readers")))
    sums = book_performance_df.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(
        F.sum("total_sessions").alias("sessions"), F.sum("total_reviews").alias("reviews"))
    ratings = (reviews.join(ba, "book_id").groupBy("author_id")
               .agg(F.avg("rating").alias("avg_rating")))
    base = dim_authors_df.select("author_id", "name", "total_books")
    return attach_metrics(base, [readers, sums, ratings], "author_id",
                          zero_cols=["readers", "sessions", "reviews"])


def language_engagement(sessions: DataFrame, books: DataFrame,
                        languages: DataFrame) -> DataFrame:
    """Reading per book language, with language names from the lookup."""
    j = sessions.join(books.select("book_id", "language_code"), "book_id", "left")
    g = j.groupBy("language_code").agg(
        F.count_distinct("book_id").alias("books_read"),
        F.count_distinct("user_id").alias("readers"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pages_read").alias("pages"))
    names = F.broadcast(languages.select("language_code", "language_name"))
    return g.join(names, "language_code", "left").select(
        "language_code", "language_name", "books_read", "readers", "sessions", "pages")


def reading_sessions_by_genre_and_country(sessions: DataFrame, books: DataFrame, users: DataFrame,
                                 genres: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Sessions, readers, books and pages per book genre and reader country.

    Genre and country are taken as stored on the loaded book and user (NULL
    when the book or user is unknown), then named from the genres and
    country_codes lookups by exact code. Sessions are first summed per
    (book, reader) pair, so the dimension joins see one row per pair rather
    than per session; the hot book's sessions collapse to one row per reader.
    """
    pairs = sessions.groupBy("book_id", "user_id").agg(
        F.count(F.lit(1)).alias("_s"), F.sum("pages_read").alias("_p"))
    j = (pairs.join(books.select("book_id", "genre_id"), "book_id", "left")
         .join(users.select("user_id", "country_code"), "user_id", "left"))
    g = j.groupBy("genre_id", "country_code").agg(
        F.sum("_s").alias("sessions"),
        F.count_distinct("user_id").alias("readers"),
        F.count_distinct("book_id").alias("books"),
        F.sum("_p").alias("pages"))
    # both lookups are fixed-size code lists
    names = F.broadcast(genres.select("genre_id", "genre_name"))
    places = F.broadcast(country_codes.select("country_code", "continent"))
    return (g.join(names, "genre_id", "left").join(places, "country_code", "left")
            .select("genre_id", "genre_name", "country_code", "continent", "sessions",
                    "readers", "books", "pages"))


def subscription_lifecycle(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    """Per subscription, the payments made while it ran: all of them, and how
    many were collected (success), failed and refunded, with the collected and
    refunded amounts (exact to cents) and the last payment time.

    A payment counts when its subscription has not ended or it was paid at or
    before ``ended_at``; a payment without ``paid_at`` counts only for a
    subscription still running. Payments of unknown subscriptions are left
    out; subscriptions without payments show zeros. Payments are aggregated
    per subscription before the join, so both join sides have one row per key.
    """
    ends = subscriptions.select("subscription_id", F.col("ended_at").alias("_end"))
    p = payments.join(ends, "subscription_id").where(
        F.col("_end").isNull() | (F.col("paid_at") <= F.col("_end")))
    cents = F.col("amount").cast("decimal(18,2)")

    def n_with(status: str):
        return F.count(F.when(F.col("status") == status, True))

    agg = p.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("payments"),
        n_with("success").alias("collected"),
        n_with("failed").alias("failed"),
        n_with("refunded").alias("refunded"),
        F.sum(F.when(F.col("status") == "success", cents)).alias("_ca"),
        F.sum(F.when(F.col("status") == "refunded", cents)).alias("_ra"),
        F.max("paid_at").alias("last_paid_at"))
    out = subscriptions.join(agg, "subscription_id", "left")
    zero = F.lit(0).cast("bigint")
    money = F.lit(0).cast("decimal(18,2)")
    return out.select(
        "subscription_id", "user_id", "plan_type", "started_at", "ended_at",
        F.col("ended_at").isNotNull().alias("ended"), "cancel_reason",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("payments", "collected", "failed", "refunded")],
        F.coalesce(F.col("_ca"), money).cast("double").alias("collected_amount"),
        F.coalesce(F.col("_ra"), money).cast("double").alias("refunded_amount"),
        "last_paid_at")


def country_engagement(user_stats_df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Reading and revenue per user country and continent."""
    g = user_stats_df.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("is_active") == F.lit(True), True)).alias("active_users"),
        F.sum("total_sessions").alias("sessions"),
        F.sum("total_pages_read").alias("pages"),
        exact_money_sum("lifetime_payments").alias("lifetime_payments"),
        F.avg("books_completed").alias("avg_books_completed"))
    cc = F.broadcast(country_codes.select("country_code", "continent"))
    return g.join(cc, "country_code", "left").select(
        "country_code", "continent", "users", "active_users", "sessions", "pages",
        "lifetime_payments", "avg_books_completed")


def device_usage_by_day(fct_sessions: DataFrame) -> DataFrame:
    """Sessions, readers and minutes per day and device type, with the device's
    share of the day's sessions."""
    s = fct_sessions.where(F.col("started_at").isNotNull())
    g = s.groupBy(F.to_date("started_at").alias("day"), "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_sk").alias("readers"),
        F.sum("session_duration_min").alias("minutes"))
    return share_of_total(g, "sessions", "share_pct", partition=["day"])


def book_completion_funnel(sessions: DataFrame) -> DataFrame:
    """Readers per book who started, passed 25/50/75 percent and finished."""
    s = sessions.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    per = s.groupBy("book_id", "user_id").agg(
        F.max("completion_pct").alias("best"),
        F.max(F.col("completion_pct") == 100).alias("done"))
    return per.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("started"),
        F.count(F.when(F.col("best") >= 25, True)).alias("past_25"),
        F.count(F.when(F.col("best") >= 50, True)).alias("past_50"),
        F.count(F.when(F.col("best") >= 75, True)).alias("past_75"),
        F.count(F.when(F.col("done"), True)).alias("finished"))


def reading_streaks(sessions: DataFrame) -> DataFrame:
    """Maximal runs of consecutive reading days per user.

    Gaps and islands over the distinct (user, day) pairs: a day minus its
    position in the user's ordered days is constant within a run. A user's
    distinct days are bounded by the calendar, so each window is small.
    """
    s = sessions.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
    days = s.groupBy("user_id", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = days.withColumn("_grp", F.date_sub("day", pos))
    return runs.groupBy("user_id", "_grp").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("n").alias("sessions")).drop("_grp")


def time_to_first_read(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Signups, readers, lower-median days to first read and readers within a
    week, per signup month.

    The median comes from a per-month histogram of day counts (bounded by the
    calendar) and a running sum, not from collecting every value of a month.
    """
    u = users.where(F.col("signup_at").isNotNull()).select("user_id", "signup_at")
    first = (sessions.where(F.col("started_at").isNotNull()).select("user_id", "started_at")
             .join(u, "user_id").where(F.col("started_at") >= F.col("signup_at"))
             .groupBy("user_id").agg(F.min("started_at").alias("first_read")))
    per_user = u.join(first, "user_id", "left").select(
        month_start("signup_at").alias("signup_month"),
        F.datediff(F.to_date("first_read"), F.to_date("signup_at")).cast("bigint").alias("d"))
    summary = per_user.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"),
        F.count("d").alias("readers"),
        F.count(F.when(F.col("d") <= 7, True)).alias("within_7_days"))
    hist = per_user.where(F.col("d").isNotNull()).groupBy("signup_month", "d").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("signup_month").orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w))
    med = (hist.join(summary.select("signup_month", "readers"), "signup_month")
           .where(F.col("cum") >= F.floor((F.col("readers") + 1) / 2))
           .groupBy("signup_month").agg(F.min("d").alias("median_days")))
    return summary.join(med, "signup_month", "left").select(
        "signup_month", "signups", "readers", "median_days", "within_7_days")


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Per-book histogram of ratings with each value's share."""
    r = reviews.where(F.col("book_id").isNotNull() & F.col("rating").isNotNull())
    g = r.groupBy("book_id", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    out = share_of_total(g, "reviews", "share", partition=["book_id"], scale=1.0)
    return out


def revenue_by_country_currency(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Successful payment totals per user country and currency."""
    p = payments.where(F.col("status") == "success")
    j = p.join(users.select("user_id", "country_code"), "user_id", "left")
    return j.groupBy("country_code", "currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("payers"),
        exact_money_sum("amount").alias("amount"))


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Counts of plan changes between a user's consecutive subscriptions."""
    s = subscriptions.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
    w = Window.partitionBy("user_id").orderBy("started_at", "subscription_id")
    pairs = s.select("user_id", F.lag("plan_type").over(w).alias("from_plan"),
                     F.col("plan_type").alias("to_plan"),
                     F.row_number().over(w).alias("_n")).where(F.col("_n") > 1)
    return pairs.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"))


def new_book_first_week(books: DataFrame, sessions: DataFrame, days: int = 7) -> DataFrame:
    """Sessions and readers of each book in its first ``days`` days on the
    platform. Sessions are joined to books (inner, skew-splittable) and
    aggregated before attaching to the book list."""
    b = books.where(F.col("added_to_platform_at").isNotNull()).select(
        "book_id", "added_to_platform_at")
    start = F.col("added_to_platform_at").cast("timestamp_ntz")
    end = F.date_add("added_to_platform_at", days).cast("timestamp_ntz")
    hits = (sessions.select("book_id", "user_id", "started_at").join(b, "book_id")
            .where((F.col("started_at") >= start) & (F.col("started_at") < end))
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("sessions"),
                                    F.count_distinct("user_id").alias("readers")))
    return attach_metrics(b, [hits], "book_id", zero_cols=["sessions", "readers"])


def session_minutes(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Minute boundaries of each session, and days from the user's signup date
    to the session's start date."""
    j = sessions.join(users.select("user_id", "signup_at"), "user_id", "left")
    return j.select("session_id",
                    minute_boundaries("started_at", "ended_at").alias("minutes"),
                    F.datediff(F.to_date("started_at"), F.to_date("signup_at")).cast("bigint")
                    .alias("days_since_signup"))


def reviews_without_reading(reviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reviews whose reviewer never had a session on the reviewed book."""
    r = reviews.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    read = sessions.select("user_id", "book_id").where(
        F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    return r.join(read, ["user_id", "book_id"], "left_anti").select(
        "review_id", "user_id", "book_id", "is_verified_reader")


def paid_subscriptions_without_payment(subscriptions: DataFrame,
                                       payments: DataFrame) -> DataFrame:
    """Subscriptions on a paid plan that no payment names."""
    s = subscriptions.where(F.col("plan_type").isin("basic", "premium"))
    p = payments.select("subscription_id").where(F.col("subscription_id").isNotNull())
    return s.join(p, "subscription_id", "left_anti").select(
        "subscription_id", "user_id", "plan_type", "started_at", "is_active")


# ------------------------------------------------ pairs, graphs, sketches

def overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of a user's sessions whose reading times overlap, with the whole
    seconds of overlap."""
    from lectern.operators.intervals import overlapping_pairs
    p = overlapping_pairs(sessions, "user_id", "session_id", "started_at", "ended_at")
    return p.select("user_id", F.col("a").alias("session_a"), F.col("b").alias("session_b"),
                    F.floor(F.col("overlap_us") / F.lit(1_000_000)).cast("bigint")
                    .alias("overlap_seconds"))


def _normalised(c: str) -> "F.Column":
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts linked through shared normalised emails or usernames, grouped
    into connected components (groups of two or more)."""
    from lectern.operators.graph import connected_components
    tokens = users.select("user_id", F.concat(F.lit("e:"), _normalised("email")).alias("token"),
                          _normalised("email").alias("_v")).unionByName(
        users.select("user_id", F.concat(F.lit("u:"), _normalised("username")).alias("token"),
                     _normalised("username").alias("_v")))
    tokens = tokens.where(F.col("_v").isNotNull() & (F.col("_v") != "")).drop("_v")
    # only tokens held by two or more accounts can link anything
    shared = tokens.groupBy("token").agg(F.count_distinct("user_id").alias("n")) \
        .where(F.col("n") > 1).select("token")
    edges = tokens.join(shared, "token", "left_semi")
    comp = connected_components(edges, "user_id", "token")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").where(F.col("group_size") > 1).select(
        "user_id", F.col("component").alias("account_group"), "group_size")


def book_pair_co_readers(sessions: DataFrame) -> DataFrame:
    """Book pairs with at least two shared readers and their Jaccard index."""
    from lectern.operators.pairs import co_occurring_pairs
    p = co_occurring_pairs(sessions, "user_id", "book_id", 2)
    return p.select(F.col("item_a").alias("book_a"), F.col("item_b").alias("book_b"),
                    F.col("shared").alias("shared_readers"), "jaccard")


def book_co_reading_rank(sessions: DataFrame) -> DataFrame:
    """Weighted PageRank of books on the co-reading graph (edges both ways,
    weighted by shared readers), with each book's number of neighbours."""
    from lectern.config import stored
    from lectern.operators.graph import pagerank
    from lectern.operators.pairs import numbered_pairs, sent
    books, pairs = numbered_pairs(sessions, "user_id", "book_id", 2)
    pairs = stored(pairs, "co-read")
    e = pairs.selectExpr("x src", "y dst", "shared weight").unionByName(
        pairs.selectExpr("y src", "x dst", "shared weight"))
    ranks = pagerank(e, damping=0.85, tol=1e-10)
    degree = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    return (ranks.join(degree, "node").join(sent(books).select(F.col("id").alias("node"), "i"), "node")
            .select(F.col("i").alias("book_id"), "score", "degree"))


def approx_daily_unique_readers(sessions: DataFrame) -> DataFrame:
    """Estimated distinct readers per day and book from HLL sketches, and per
    day by merging that day's book sketches."""
    from lectern.operators.sketches import distinct_sketch, sketch_estimate, union_sketches
    s = sessions.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull())
    per_book = s.groupBy(F.to_date("started_at").alias("day"), "book_id").agg(
        distinct_sketch("user_id").alias("sk"))
    per_book = per_book.checkpoint(eager=True)
    per_day = per_book.groupBy("day").agg(union_sketches("sk").alias("sk"))
    books = per_book.select(F.lit("book").alias("scope"), "day", "book_id",
                            sketch_estimate("sk").alias("readers_estimate"))
    days = per_day.select(F.lit("day").alias("scope"), "day",
                          F.lit(None).cast("string").alias("book_id"),
                          sketch_estimate("sk").alias("readers_estimate"))
    return books.unionByName(days)


def approx_session_minutes_quantiles(fct_sessions: DataFrame,
                                     probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate percentiles of session minutes per device type (rank error
    at most 1/10,000), with the exact count."""
    from lectern.operators.sketches import quantiles
    s = fct_sessions.where(F.col("session_duration_min").isNotNull())
    g = s.groupBy("device_type").agg(quantiles("session_duration_min", list(probs)).alias("qs"),
                                     F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(p) for p in probs])
    return g.select("device_type", F.posexplode("qs").alias("i", "minutes"), "n", qs.alias("_q")) \
        .select("device_type", F.element_at("_q", F.col("i") + 1).alias("q"),
                F.col("minutes").cast("bigint").alias("minutes"), "n")


def approx_top_books(sessions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Books holding at least ``min_share`` of all sessions. Per-book counts
    are partially aggregated on the map side, so they are exact and cheap; the
    total is a scalar subquery."""
    counts = sessions.groupBy("book_id").agg(F.count(F.lit(1)).alias("c"))
    total = sessions.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("book_id").isNotNull() & (F.col("c") >= total * F.lit(min_share))) \
        .select("book_id", F.col("c").cast("double").alias("sessions_estimate"),
                (F.col("c") / total).alias("share_estimate"))
