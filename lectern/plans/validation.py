"""Validation of incoming session rows with quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import CALENDAR_END, CALENDAR_START
from lectern.plans.checks import DEVICE_TYPES


def session_reasons(feed: DataFrame, users: DataFrame, books: DataFrame) -> DataFrame:
    """The feed with a sorted, distinct array ``reasons`` of every rule a row
    breaks (empty when it passes)."""
    u = users.select(F.col("user_id").alias("_u")).distinct()
    b = books.select(F.col("book_id").alias("_b")).distinct()
    j = (feed.join(u, feed["user_id"] == u["_u"], "left")
         .join(b, feed["book_id"] == b["_b"], "left"))
    d = F.to_date("started_at")
    rules = [
        ("null_user", F.col("user_id").isNull()),
        ("unknown_user", F.col("user_id").isNotNull() & F.col("_u").isNull()),
        ("null_book", F.col("book_id").isNull()),
        ("unknown_book", F.col("book_id").isNotNull() & F.col("_b").isNull()),
        ("open", F.col("ended_at").isNull()),
        ("negative_duration", F.col("ended_at") < F.col("started_at")),
        ("bad_pages", F.col("pages_read").isNull() | (F.col("pages_read") < 0)),
        ("bad_completion", F.col("completion_pct").isNull() | (F.col("completion_pct") < 0)
         | (F.col("completion_pct") > 100)),
        ("bad_device", F.col("device_type").isNotNull()
         & ~F.col("device_type").isin(DEVICE_TYPES)),
        ("outside_calendar", d.isNotNull()
         & ~d.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                      for code, cond in rules])
    reasons = F.array_sort(F.array_distinct(F.array_compact(codes)))
    return j.select(*[feed[c] for c in feed.columns], reasons.alias("reasons"))


def split_sessions(feed: DataFrame, users: DataFrame, books: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reasons)."""
    checked = session_reasons(feed, users, books)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0)
    return valid, bad
