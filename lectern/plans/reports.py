"""Summary reports over the built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import month_start, round2
from lectern.operators.relational import mode_of, share_of_total


def report_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_top_users(user_stats_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active users with the best revenue rank (ties by user_id)."""
    return (user_stats_df.where(F.col("is_active") == F.lit(True))
            .orderBy(F.col("revenue_rank").asc(), F.col("user_id").asc())
            .limit(k)
            .select("user_id", "country_code", "total_pages_read", "books_completed",
                    round2("lifetime_payments").alias("lifetime_payments"), "revenue_rank"))


def report_genres(genres: DataFrame, book_performance_df: DataFrame) -> DataFrame:
    """Books, authors, readers, sessions and rating per genre, over available
    books. The genres lookup is tiny and fixed, so it is broadcast."""
    b = book_performance_df.where(F.col("is_available") == F.lit(True))
    j = b.join(F.broadcast(genres.select("genre_id", "genre_name")), "genre_id", "inner")
    g = j.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("num_books"),
        F.count_distinct("author_id").alias("num_authors"),
        F.sum("total_readers").alias("total_readers"),
        F.sum("total_sessions").alias("total_sessions"),
        round2(F.avg("genre_avg_rating")).alias("genre_avg_rating"))
    return g.orderBy(F.col("genre_avg_rating").desc_nulls_last(), F.col("genre_name"))


def report_monthly_revenue(fct_transactions_df: DataFrame) -> DataFrame:
    """Successful revenue per billing month and plan, its share of the all-time
    total, and the most common payment method. Sums are exact in cents."""
    ok = fct_transactions_df.where(F.col("payment_status") == "success")
    g = ok.groupBy(month_start("billing_period_start").alias("month"), "plan_type").agg(
        F.sum(F.col("payment_amount").cast("decimal(18,2)")).alias("_rev"),
        mode_of("payment_method").alias("top_payment_method"))
    out = share_of_total(g, "_rev", "_share").select(
        "month", "plan_type",
        round2(F.col("_rev").cast("double")).alias("total_revenue"),
        round2("_share").alias("pct_of_total_revenue"),
        "top_payment_method")
    return out.orderBy(F.col("month").asc_nulls_last(), F.col("plan_type").asc_nulls_last())
