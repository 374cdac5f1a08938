"""What readers do with the platform: how many read at once, and whether they read the genres
that they chose."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_concurrent_readers(sessions: DataFrame) -> DataFrame:
    """The most users reading at the same moment of each day, and the first such moment.

    Sessions are cut at midnight, and a user's overlapping sessions of a day are trimmed to what
    the earlier ones leave, so each user counts once. Readers are then counted within
    each minute of a day side by side; only one row per minute meets in a day's window."""
    valid = sessions.where("user_id is not null and ended_at > started_at")
    last = F.to_date(F.expr("ended_at - interval 1 microsecond"))
    daily = valid.select("user_id", "started_at", "ended_at",
                         F.explode(F.sequence(F.to_date("started_at"), last)).alias("day"))
    midnight, next_midnight = (d.cast("timestamp_ntz") for d in (F.col("day"), F.date_add("day", 1)))
    pieces = daily.select("user_id", "day", F.greatest("started_at", midnight).alias("start"),
                          F.least("ended_at", next_midnight).alias("stop"))
    earlier = (Window.partitionBy("user_id", "day").orderBy("start", "stop")
               .rowsBetween(Window.unboundedPreceding, -1))
    once = pieces.withColumn("start", F.greatest("start", F.max("stop").over(earlier))).where("start < stop")
    changes = once.select("day", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))))
    # who reads until midnight leaves no trace in the day that ends there
    instants = (changes.where(F.to_date("at") == F.col("day")).groupBy("day", "at").agg(F.sum("change").alias("change"))
                .withColumn("minute", F.hour("at") * 60 + F.minute("at")))
    reading = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    minutes = (instants.withColumn("reading", reading).groupBy("day", "minute")
               .agg(F.sum("change").alias("change"), F.min(F.struct(-F.col("reading"), "at")).alias("top")))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    tops = minutes.select("day", F.struct((F.col("top")["col1"] - carried).alias("less"), F.col("top")["at"].alias("at"))
                          .alias("top"))
    return (tops.groupBy("day").agg(F.min("top").alias("top"))
            .select("day", (-F.col("top.less")).alias("peak_readers"), F.col("top.at").alias("peak_start")))


def genre_preference_uptake(users: DataFrame, sessions: DataFrame, books: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: users who chose it, users who read it, users who did both, and their sessions.

    Sessions are summed per reader and book before they meet the books. The genres lookup is
    small and fixed, so it goes to all tasks."""
    parts = F.transform(F.split("preferred_genres", r"\|"), lambda g: F.regexp_replace(g, r"^\s+|\s+$", ""))
    chosen = users.select("user_id", F.explode(F.array_distinct(parts)).alias("genre_id")).withColumn("chose", F.lit(1))
    read = (sessions.groupBy("user_id", "book_id").agg(F.count(F.lit(1)).alias("sessions"))
            .join(books.select("book_id", "genre_id"), "book_id")
            .groupBy("user_id", "genre_id").agg(F.sum("sessions").alias("sessions"))
            .join(users.select("user_id"), "user_id", "left_semi"))
    both = chosen.join(read, ["user_id", "genre_id"], "full").groupBy("genre_id").agg(
        F.count("chose").alias("choosers"), F.count("sessions").alias("readers"),
        F.count(F.when(F.col("chose") == 1, F.col("sessions"))).alias("choosers_reading"),
        F.sum("sessions").alias("sessions"),
        F.sum(F.when(F.col("chose") == 1, F.col("sessions"))).alias("chooser_sessions"))
    counts = [c for c in both.columns if c != "genre_id"]
    return (F.broadcast(genres.select("genre_id", "genre_name")).join(both, "genre_id", "left")
            .select("genre_id", "genre_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
