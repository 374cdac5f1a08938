"""What subscriptions allow, what was paid for them, and who earns from it."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import month_start
from lectern.operators.intervals import latest_running, uncovered_days

LAST_DAY = dt.date(2025, 1, 31)
PAID_PLANS = ("basic", "premium")
UNLIMITED = -1


def plan_book_allowance(sessions: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct books per reader, month and the plan held when each session began, against the
    plan's monthly allowance. Where several subscriptions run, the latest started one counts."""
    read = sessions.where("book_id is not null").select("user_id", "book_id", "started_at")
    held = latest_running(read, subscriptions, "user_id", "started_at", "started_at", "ended_at",
                          ["subscription_id", "plan_type"])
    month = month_start("started_at").alias("month")
    books = (held.select("user_id", month, "plan_type", "book_id").distinct()
             .groupBy("user_id", "month", "plan_type").agg(F.count(F.lit(1)).alias("books_read")))
    allowed = plans.select(F.col("plan_type").alias("_plan"), F.col("max_books_per_month").alias("max_books"))
    over = (F.when(F.col("max_books").isNull(), None).when(F.col("max_books") == UNLIMITED, 0)
            .otherwise(F.greatest(F.col("books_read") - F.col("max_books"), F.lit(0))))
    return books.join(allowed, F.col("plan_type") == F.col("_plan"), "left").select(
        "user_id", "month", "plan_type", "books_read", "max_books", over.cast("bigint").alias("books_over"))


def unpaid_subscription_gaps(subscriptions: DataFrame, payments: DataFrame,
                             last_day: dt.date = LAST_DAY) -> DataFrame:
    """Stretches of days that a paid subscription ran, up to ``last_day``, without a successful
    payment for them, and how many payments failed whose billing period touches the gap."""
    until = F.coalesce(F.date_sub(F.to_date("ended_at"), 1), F.lit(last_day))
    runs = subscriptions.where(F.col("plan_type").isin(*PAID_PLANS)).select(
        "subscription_id", "user_id", F.to_date("started_at").alias("first"),
        F.least(until, F.lit(last_day)).alias("last"))
    periods = payments.select("subscription_id", "status", F.col("billing_period_start").alias("start"),
                              F.col("billing_period_end").alias("end"))
    gaps = uncovered_days(runs, periods.where("status = 'success'"), "subscription_id")
    failed = (periods.where("status = 'failed' and start <= end")
              .groupBy(F.col("subscription_id").alias("_id"), "start", "end").agg(F.count(F.lit(1)).alias("_n")))
    touches = ((F.col("subscription_id") == F.col("_id")) & (F.col("start") <= F.col("gap_end"))
               & (F.col("end") >= F.col("gap_start")))
    return (gaps.join(failed, touches, "left").groupBy("subscription_id", "user_id", "gap_start", "gap_end")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failed_payments"))
            .select("subscription_id", "user_id", "gap_start", "gap_end",
                    (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("days"), "failed_payments"))


def author_revenue_shares(payments: DataFrame, sessions: DataFrame, books: DataFrame) -> DataFrame:
    """Monthly revenue per author and currency. Every successful payment is divided over the
    pages that its payer read in the billing period; what nobody wrote or read goes to the null
    author, so that the shares add up to the payments.

    Pages are summed per reader, day and author first. Payments and reading meet within
    a reader's month, so no payment is held against a reader's whole history.
    """
    authors = books.select("book_id", "author_id")
    days = (sessions.where("pages_read > 0 and user_id is not null").join(authors, "book_id", "left")
            .groupBy(F.col("user_id").alias("_reader"), F.to_date("started_at").alias("_day"), "author_id")
            .agg(F.sum("pages_read").alias("_pages")).withColumn("_month", F.trunc("_day", "month")))
    paid = payments.where("status = 'success' and amount is not null").select(
        "payment_id", "user_id", "amount", "currency",
        F.col("billing_period_start").alias("_from"), F.col("billing_period_end").alias("_to"))
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_to", "month"), F.expr("interval 1 month"))
    spread = paid.where("_from <= _to").withColumn("_in", F.explode(months))
    read = (spread.join(days, (F.col("user_id") == F.col("_reader")) & (F.col("_in") == F.col("_month"))
                        & F.col("_day").between(F.col("_from"), F.col("_to")))
            .groupBy("payment_id", "author_id").agg(F.sum("_pages").alias("_pages")))
    parts = read.withColumn("_all", F.sum("_pages").over(Window.partitionBy("payment_id")))
    share = F.coalesce(F.col("amount") * F.col("_pages") / F.col("_all"), F.col("amount"))
    return (paid.join(parts, "payment_id", "left")
            .groupBy(month_start("_from").alias("month"), "author_id", "currency")
            .agg(F.sum(share).alias("revenue"), F.count(F.lit(1)).alias("payments")))


def deferred_revenue(payments: DataFrame) -> DataFrame:
    """Revenue billed, earned and still deferred per currency and month. A successful payment is
    earned evenly over the days of its billing period, in whole cents. Payments without a usable
    period are billed in a row without month and never earned.

    Each payment gives one row per month that it touches; the running total goes over
    the table of months, not over payments."""
    paid = payments.where("status = 'success' and amount is not null").select(
        "currency", (F.col("amount").cast("decimal(18,2)") * 100).cast("bigint").alias("cents"),
        F.col("billing_period_start").alias("first"), F.col("billing_period_end").alias("last"))
    months = F.when(F.col("first") <= F.col("last"), F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    spread = paid.withColumn("month", F.explode_outer(months))
    until = "cents * (datediff({}, first) + 1) div (datediff(last, first) + 1)"
    before = F.when(F.col("month") > F.col("first"), F.expr(until.format("date_sub(month, 1)"))).otherwise(0)
    earned = F.when(F.col("month").isNotNull(), F.expr(until.format("least(last, last_day(month))")) - before)
    starts = F.col("month").isNull() | (F.col("month") == F.trunc("first", "month"))
    monthly = spread.groupBy("month", "currency").agg(
        F.sum(F.when(starts, F.col("cents")).otherwise(0)).alias("billed"), F.sum(earned).alias("earned"))
    so_far = Window.partitionBy("currency").orderBy("month")
    deferred = F.when(F.col("month").isNotNull(), F.sum(F.col("billed") - F.col("earned")).over(so_far))
    return monthly.select("month", "currency", *[(c / 100).cast("double").alias(name) for name, c in (
        ("billed", F.col("billed")), ("earned", F.col("earned")), ("deferred", deferred))])
