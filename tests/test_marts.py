"""The wide marts and the reports on them, over a small made-up warehouse whose
measures are worked out by hand."""

import datetime as dt

import pytest

from lectern import schemas
from lectern.plans import analytics, models, reports

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def w(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, schemas.FEEDS[name].schema)

    authors = table("authors", [("A1", "Ann", "FR", 1950, None, D(2020, 1, 1)), ("A2", "Bo", "US", 1960, None, D(2020, 1, 1))])
    books = table("books", [
        ("B1", "A1", "one", "GEN01", "en", D(2000, 1, 1), 100, D(2020, 1, 1), True),
        ("B2", "A1", "two", "GEN01", "en", D(2000, 1, 1), 100, D(2020, 1, 1), True),
        ("B3", "A2", "unread", "GEN02", "en", D(2000, 1, 1), 100, D(2020, 1, 1), False)])
    users = table("users", [
        (f"U{i}", f"u{i}@x.org", f"u{i}", c, T(2024, 1, 1), 1990, "GEN01", "mobile", active, None, D(2024, 1, 1))
        for i, c, active in ((1, "FR", True), (2, "FR", False), (3, "US", True))])
    subs = table("subscriptions", [
        ("S1", "U1", "basic", T(2024, 1, 1), None, 9.99, "card", "auto", True, None, D(2024, 1, 1)),
        ("S2", "U1", "premium", T(2024, 3, 1), None, 19.99, "card", "auto", True, None, D(2024, 3, 1)),
        ("S3", "U3", "free", T(2024, 5, 1), None, 0.0, None, "manual", True, None, D(2024, 5, 1))])
    pays = table("payments", [
        (f"P{i}", s, "U1", T(2024, 4, 1), amount, "USD", "card", status, D(2024, 4, 1), D(2024, 5, 1), T(2024, 4, 1))
        for i, s, amount, status in ((1, "S1", 9.99, "success"), (2, "S2", 19.99, "failed"), (3, "S2", 0.03, "success"))])
    start = T(2025, 1, 1, 10)
    sessions = table("reading_sessions", [
        # user, book, minutes, pages, completion
        (f"R{i}", u, b, start + dt.timedelta(days=d), start + dt.timedelta(days=d, minutes=m), p, "mobile", c)
        for i, (u, b, d, m, p, c) in enumerate([
            ("U1", "B1", 0, 10, 10, 50.0), ("U1", "B1", 1, 30, 20, 100.0), ("U2", "B1", 0, 20, 30, 100.0),
            ("U1", "B2", 2, 20, None, None), (None, "B1", 0, 5, 5, 100.0), ("U9", "B1", 0, 5, 5, 10.0),
            ("U2", "B9", 3, 5, 7, 100.0)])])
    reviews = table("reviews", [("V1", "U1", "B1", 5, None, start, True), ("V2", "U2", "B1", 2, None, start, False),
                                ("V3", "U2", "B1", 2, None, start, False)])
    out = {"authors": authors, "books": books, "sessions": sessions, "reviews": reviews}
    out["dim_users"], out["dim_books"] = models.dim_users(users), models.dim_books(books, authors)
    out["dim_authors"] = models.dim_authors(authors, books)
    fact = models.fct_reading_sessions(sessions, out["dim_users"], out["dim_books"])
    rated = models.fct_reviews(reviews, out["dim_users"], out["dim_books"])
    out["books_mart"] = models.book_performance(out["dim_books"], fact, rated)
    out["users_mart"] = models.user_stats(out["dim_users"], fact, rated,
                                          models.fct_transactions(subs, pays, out["dim_users"]))
    return out


def test_book_performance(w):
    got = {r.book_id: r for r in w["books_mart"].collect()}
    b = got["B1"]
    # five sessions; two known readers, who both finished; unknown readers are none
    assert (b.total_sessions, b.total_readers, b.completion_rate) == (5, 2, 1.0)
    assert b.avg_completion_pct == pytest.approx(72.0) and b.avg_pages_per_session == pytest.approx(14.0)
    assert (b.total_reviews, b.avg_rating, b.verified_review_rate) == (3, 3.0, 33.0)
    b = got["B2"]
    assert (b.total_sessions, b.total_readers, b.completion_rate, b.avg_completion_pct, b.avg_rating) == (1, 1, 0.0, None, None)
    # genre means run over books, those without a rating left out
    assert (b.genre_avg_rating, b.genre_avg_completion_rate) == (3.0, 0.5)
    b = got["B3"]
    assert (b.total_sessions, b.total_readers, b.total_reviews, b.completion_rate, b.genre_avg_rating) == (0, 0, 0, None, None)


def test_user_stats(w):
    got = {r.user_id: r for r in w["users_mart"].collect()}
    u = got["U1"]
    assert (u.total_sessions, u.total_pages_read, u.books_started, u.books_completed) == (3, 30, 2, 1)
    assert u.avg_session_duration_min == pytest.approx(20.0) and u.avg_completion_pct == pytest.approx(75.0)
    assert (u.days_since_last_session, u.total_reviews, u.avg_rating_given) == (29, 1, 5.0)
    # all payments count, whatever became of them; tenure runs between subscription starts
    assert (u.lifetime_payments, u.total_failed_payments, u.tenure_as_paying_user) == (pytest.approx(30.01), 1, 60)
    u = got["U2"]       # the book they finished elsewhere is not in the catalogue
    assert (u.total_sessions, u.total_pages_read, u.books_started, u.books_completed) == (2, 37, 1, 1)
    u = got["U3"]
    assert (u.total_sessions, u.total_pages_read, u.lifetime_payments, u.days_since_last_session) == (0, 0, 0.0, None)
    assert [(got[i].pages_read_rank, got[i].books_completed_rank, got[i].revenue_rank) for i in ("U1", "U2", "U3")] == \
        [(2, 1, 1), (1, 1, 2), (3, 2, 2)]


def test_reports_on_the_marts(spark, w):
    top = reports.report_top_users(w["users_mart"]).collect()
    assert [(r.user_id, r.lifetime_payments) for r in top] == [("U1", 30.01), ("U3", 0.0)]
    genres = spark.createDataFrame([("GEN01", "Crime"), ("GEN02", "Poetry")], "genre_id string, genre_name string")
    assert [tuple(r) for r in reports.report_genres(genres, w["books_mart"]).collect()] == [("Crime", 2, 1, 3, 6, 3.0)]
    a = {r.author_id: tuple(r)[2:] for r in analytics.author_performance(
        w["dim_authors"], w["books_mart"], w["sessions"], w["books"], w["reviews"]).collect()}
    assert a == {"A1": (2, 3, 6, 3, 3.0), "A2": (1, 0, 0, 0, None)}        # readers as delivered, U9 too
    codes = spark.createDataFrame([("FR", "Europe"), ("US", "Americas")], "country_code string, continent string")
    c = {r.country_code: tuple(r)[1:] for r in analytics.country_engagement(w["users_mart"], codes).collect()}
    assert c["FR"] == ("Europe", 2, 1, 5, 67, 30.01, 1.0) and c["US"][:4] == ("Americas", 1, 1, 0)
