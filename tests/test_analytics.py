"""Per-entity analytics jobs on small hand-built tables with odd rows."""

import datetime as dt

from lectern.plans.analytics import reading_sessions_by_genre_and_country, subscription_lifecycle


def test_subscription_lifecycle_counts_payments_while_running(spark):
    t = dt.datetime
    # made-up subscriptions: S1 ended, S2 still running, S3 never paid
    subs = spark.createDataFrame([
        ("S1", "U1", "basic", t(2024, 1, 1), t(2024, 3, 1), "price"),
        ("S2", "U2", "premium", t(2024, 2, 1), None, None),
        ("S3", "U3", "free", t(2024, 2, 5), None, None),
    ], "subscription_id string, user_id string, plan_type string, started_at timestamp_ntz, "
       "ended_at timestamp_ntz, cancel_reason string")
    # made-up payments with odd rows: after the end, no paid_at, unknown
    # subscription, pending and refunded statuses
    pays = spark.createDataFrame([
        ("S1", t(2024, 1, 1), 9.99, "success"),
        ("S1", t(2024, 1, 31), 9.99, "failed"),
        ("S1", t(2024, 3, 1), 9.99, "refunded"),
        ("S1", t(2024, 3, 2), 9.99, "success"),
        ("S1", None, 9.99, "success"),
        ("S2", t(2024, 2, 1), 19.99, "success"),
        ("S2", t(2024, 3, 2), 19.99, "pending"),
        ("S2", None, 19.99, "success"),
        ("S9", t(2024, 2, 1), 5.0, "success"),
    ], "subscription_id string, paid_at timestamp_ntz, amount double, status string")
    got = {r.subscription_id: r for r in subscription_lifecycle(subs, pays).collect()}
    assert set(got) == {"S1", "S2", "S3"}
    s1, s2, s3 = got["S1"], got["S2"], got["S3"]
    assert (s1.payments, s1.collected, s1.failed, s1.refunded) == (3, 1, 1, 1)
    assert (s1.collected_amount, s1.refunded_amount) == (9.99, 9.99)
    assert s1.ended and s1.last_paid_at == t(2024, 3, 1)
    assert (s2.payments, s2.collected, s2.failed, s2.refunded) == (3, 2, 0, 0)
    assert s2.collected_amount == 39.98 and not s2.ended
    assert (s3.payments, s3.collected, s3.collected_amount, s3.last_paid_at) == (0, 0, 0.0, None)


def test_reading_by_genre_and_country_keeps_unknowns_as_null_groups(spark):
    # made-up sessions: B9 is an unknown book, one session has no user, U3's
    # country is not in the lookup, and U1 reads B1 three times
    sessions = spark.createDataFrame([
        ("B1", "U1", 10), ("B1", "U1", 5), ("B1", "U1", None), ("B1", "U2", 7),
        ("B2", "U1", 3), ("B9", "U1", 1), ("B1", None, 2), ("B2", "U3", 4),
    ], "book_id string, user_id string, pages_read int")
    books = spark.createDataFrame([("B1", "GEN01"), ("B2", "GEN01")],
                                  "book_id string, genre_id string")
    users = spark.createDataFrame([("U1", "DE"), ("U2", "DE"), ("U3", "de")],
                                  "user_id string, country_code string")
    genres = spark.createDataFrame([("GEN01", "Fantasy")], "genre_id string, genre_name string")
    countries = spark.createDataFrame([("DE", "Europe")], "country_code string, continent string")
    got = {(r.genre_id, r.country_code): r for r in reading_sessions_by_genre_and_country(
        sessions, books, users, genres, countries).collect()}
    assert set(got) == {("GEN01", "DE"), (None, "DE"), ("GEN01", None), ("GEN01", "de")}
    de = got[("GEN01", "DE")]
    assert (de.sessions, de.readers, de.books, de.pages) == (5, 2, 2, 25)
    assert (de.genre_name, de.continent) == ("Fantasy", "Europe")
    # the unknown book has no genre but is still a distinct book id read
    unknown_book = got[(None, "DE")]
    assert (unknown_book.sessions, unknown_book.books, unknown_book.genre_name) == (1, 1, None)
    no_user = got[("GEN01", None)]
    assert (no_user.sessions, no_user.readers, no_user.pages) == (1, 0, 2)
    assert got[("GEN01", "de")].continent is None
