"""Billing plans against plain loops over made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from lectern import schemas
from lectern.operators.intervals import latest_running
from lectern.plans import billing

DAY = dt.date(2024, 1, 1)
START = dt.datetime(2023, 11, 1)


def table(spark, name, rows):
    """Rows of a feed given as dicts; columns left out are null."""
    schema = {**{n: s.schema for n, s in schemas.FEEDS.items()}, **schemas.LOOKUPS}[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_allowance_follows_the_plan_held_at_the_time(spark):
    r = random.Random(5)
    moment = lambda: START + dt.timedelta(hours=r.randint(0, 24 * 120))
    # one busy reader with very many overlapping subscriptions, and a few others
    subs = [{"subscription_id": f"S{i:03}", "user_id": r.choice(["u1", "u1", "u2", None]), "started_at": moment(),
             "plan_type": r.choice(["free", "basic", "premium", "gold", None])} for i in range(150)]
    for s in subs:
        s["ended_at"] = r.choice([None, s["started_at"], moment(), s["started_at"] + dt.timedelta(hours=r.randint(1, 900))])
    sessions = [{"session_id": f"R{i}", "user_id": r.choice(["u1", "u1", "u2", "u3", None]), "started_at": r.choice([moment(), moment(), None]),
                 "book_id": r.choice([None, *[f"B{b}" for b in range(30)]])} for i in range(1500)]
    allowed = {"free": 3, "basic": 20, "premium": -1}
    want = defaultdict(set)
    for s in sessions:
        at = s["started_at"]
        running = [p for p in subs if at and s["book_id"] and p["user_id"] and p["user_id"] == s["user_id"]
                   and p["started_at"] <= at and (p["ended_at"] is None or p["ended_at"] > at)]
        if running:
            plan = max(running, key=lambda p: (p["started_at"], p["subscription_id"]))["plan_type"]
            want[s["user_id"], at.date().replace(day=1), plan].add(s["book_id"])
    rows = set()
    for (user, month, plan), books in want.items():
        most = allowed.get(plan)
        over = None if most is None else 0 if most == -1 else max(0, len(books) - most)
        rows.add((user, month, plan, len(books), most, over))
    plans = table(spark, "subscription_types", [{"plan_type": p, "max_books_per_month": n} for p, n in allowed.items()])
    got = billing.plan_book_allowance(table(spark, "reading_sessions", sessions), table(spark, "subscriptions", subs), plans)
    assert {tuple(x) for x in got.collect()} == rows and len(rows) > 10


def test_events_meet_their_period_without_being_grouped(spark):
    """Grouping by all columns would sort the joined events, which takes the memory of a task, and
    would merge equal ones."""
    at = dt.datetime(2024, 5, 1)
    events = spark.createDataFrame([("u1", at), ("u1", at), ("u1", at + dt.timedelta(400)), ("u2", at)], "who string, at timestamp_ntz")
    periods = spark.createDataFrame([("u1", at - dt.timedelta(500), None, "a"), ("u1", at, at + dt.timedelta(1), "b"),
                                     ("u2", at - dt.timedelta(1), at, "c")],
                                    "who string, start timestamp_ntz, stop timestamp_ntz, plan string")
    got = latest_running(events, periods, "who", "at", "start", "stop", ["plan"])
    assert sorted(tuple(x) for x in got.collect()) == [("u1", at, "b"), ("u1", at, "b"), ("u1", at + dt.timedelta(400), "a")]


def test_gaps_equal_counting_day_by_day(spark):
    r = random.Random(6)
    day = lambda most=60: DAY + dt.timedelta(days=r.randint(0, most))
    subs, payments = [], []
    for i in range(60):
        start = dt.datetime.combine(day(30), dt.time(r.randint(0, 23)))
        end = r.choice([None, start, start + dt.timedelta(days=r.randint(1, 60))])
        subs.append({"subscription_id": f"S{i}", "user_id": f"u{i}", "plan_type": r.choice(["basic", "premium", "Premium", "free"]),
                     "started_at": start, "ended_at": end})
        for _ in range(r.randint(0, 7)):    # nested, repeated, touching, reversed and open periods
            a = day()
            b = a + dt.timedelta(days=r.choice([0, 3, 9, 29, -2]))
            payments += [{"payment_id": f"P{len(payments)}", "subscription_id": f"S{i}", "status": r.choice(["success", "success", "failed", "Success"]),
                          "billing_period_start": r.choice([a, a, a, None]), "billing_period_end": b}] * r.choice([1, 1, 2])
    last, want = DAY + dt.timedelta(days=70), set()
    for s in subs:
        def holding(status, d):
            return [k for k, p in enumerate(payments) if p["subscription_id"] == s["subscription_id"] and p["status"] == status
                    and p["billing_period_start"] and p["billing_period_start"] <= d <= p["billing_period_end"]]
        d, end = s["started_at"].date(), min(last, s["ended_at"].date() - dt.timedelta(1)) if s["ended_at"] else last
        run = []
        while s["plan_type"] in ("basic", "premium") and d <= end + dt.timedelta(1):
            if d <= end and not holding("success", d):
                run.append(d)
            elif run:
                failed = {k for x in run for k in holding("failed", x)}
                want.add((s["subscription_id"], s["user_id"], run[0], run[-1], len(run), len(failed)))
                run = []
            d += dt.timedelta(1)
    got = billing.unpaid_subscription_gaps(table(spark, "subscriptions", subs), table(spark, "payments", payments), last)
    assert {tuple(x) for x in got.collect()} == want and len(want) > 20


def test_shares_add_up_to_the_payments(spark):
    r = random.Random(7)
    payments = [{"payment_id": f"P{i}", "user_id": r.choice(["u1", "u2", "u3", None]), "amount": r.choice([9.99, 19.99, -5.0, None]),
                 "currency": r.choice(["EUR", "USD", None]), "status": r.choice(["success", "success", "failed"]),
                 "billing_period_start": DAY + dt.timedelta(days=r.randint(0, 50)) if i % 9 else None,
                 "billing_period_end": DAY + dt.timedelta(days=r.randint(20, 80))} for i in range(200)]
    sessions = [{"session_id": f"R{i}", "user_id": r.choice(["u1", "u2", None]), "book_id": f"B{r.randint(0, 9)}", "pages_read": r.choice([None, -3, 0, 5, 70]),
                 "started_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randint(0, 1500))} for i in range(300)]
    books = [{"book_id": f"B{i}", "author_id": r.choice(["A1", "A2", None])} for i in range(8)]
    author = {b["book_id"]: b["author_id"] for b in books}
    revenue, count, total = defaultdict(float), defaultdict(set), defaultdict(float)
    for p in payments:
        if p["status"] != "success" or p["amount"] is None:
            continue
        a, b = p["billing_period_start"], p["billing_period_end"]
        read = [s for s in sessions if a and s["user_id"] and s["user_id"] == p["user_id"] and (s["pages_read"] or 0) > 0
                and a <= s["started_at"].date() <= b] or [{"book_id": None, "pages_read": 1}]
        pages, month = sum(s["pages_read"] for s in read), a and a.replace(day=1)
        total[month, p["currency"]] += p["amount"]
        for s in read:
            key = month, author.get(s["book_id"]), p["currency"]
            revenue[key] += p["amount"] * s["pages_read"] / pages
            count[key].add(p["payment_id"])
    got = {(x.month, x.author_id, x.currency): x for x in billing.author_revenue_shares(
        table(spark, "payments", payments), table(spark, "reading_sessions", sessions), table(spark, "books", books)).collect()}
    assert got.keys() == revenue.keys()
    for key, x in got.items():
        assert x.revenue == pytest.approx(revenue[key]) and x.payments == len(count[key])
    for (month, currency), amount in total.items():
        assert sum(x.revenue for k, x in got.items() if (k[0], k[2]) == (month, currency)) == pytest.approx(amount)
