"""Held-out quality of the learned models at the largest test scale."""
from pyspark.sql import functions as F

from lectern import entrypoints as E
from lectern.plans.loads import Sources
from tests.conftest import sf_dir


def test_rating_predictions_beat_the_mean(spark):
    d = sf_dir("sf0.1")
    r = Sources(spark, d).reviews.where(F.col("rating").between(1, 5))
    pred = E.rating_prediction(spark, d)
    split = F.lit("2024-11-01").cast("timestamp_ntz")
    test = r.where((F.col("created_at") >= split)
                   & (F.col("created_at") < F.lit("2025-01-01").cast("timestamp_ntz")))
    mu = r.where(F.col("created_at") < split).agg(F.avg("rating")).collect()[0][0]
    j = pred.join(test, "review_id")
    assert j.count() == test.count()
    rmse = j.agg(F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2))).collect()[0][0]
    base = test.agg(F.sqrt(F.avg((F.lit(mu) - F.col("rating")) ** 2))).collect()[0][0]
    assert rmse <= 0.9 * base
    assert j.where("predicted_rating < 1 or predicted_rating > 5").count() == 0


def test_recommendations_are_unread_available_and_complete(spark):
    d = sf_dir("sf0.01")
    src = Sources(spark, d)
    recs = E.book_recommendations(spark, d).cache()
    offered = {r.book_id for r in src.books.where("is_available").collect()}
    read = {}
    for r in src.sessions.select("user_id", "book_id").union(
            src.reviews.where("rating between 1 and 5").select("user_id", "book_id")).distinct().collect():
        if r.user_id and r.book_id:
            read.setdefault(r.user_id, set()).add(r.book_id)
    known = {r.user_id for r in src.users.select("user_id").collect()}
    got = {}
    for r in recs.collect():
        got.setdefault(r.user_id, {})[r.rank] = r.book_id
    assert got.keys() == {u for u in read if u in known and offered - read[u]}
    for u, books in got.items():
        assert len(set(books.values())) == min(10, len(offered - read[u])) == max(books)
        assert set(books.values()) <= offered - read[u]
    assert recs.where("score > 0").count() > recs.count() / 4
