"""Reader measures against plain loops over made-up rows."""

import datetime as dt
import random

from lectern.plans import billing, readers
from tests.test_billing import table

START = dt.datetime(2024, 3, 1)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def test_peaks_equal_counting_every_minute(spark):
    r = random.Random(8)
    rows = []
    for i in range(400):        # overlapping, touching, reversed, open and very long sessions
        start = START + r.randint(0, 4 * 1440) * MINUTE
        stop = r.choice([start + r.randint(-5, 200) * MINUTE, start + r.randint(1, 3) * DAY, None]) if i % 9 == 0 \
            else start + r.randint(1, 90) * MINUTE
        rows.append((r.choice(["u1", "u1", *[f"u{k}" for k in range(20)], None]), start, stop))
    rows.append(("u1", START + 6 * DAY - 5 * MINUTE, START + 6 * DAY))      # ends at midnight
    reading = {}
    for user, start, stop in rows:
        while user and stop and start < stop:
            reading.setdefault(start, set()).add(user)
            start += MINUTE
    want = {}
    for at in sorted(reading):
        n = len(reading[at])
        if n > want.get(at.date(), (0, None))[0]:
            want[at.date()] = (n, at)
    sessions = [{"session_id": f"S{i}", "user_id": u, "started_at": s, "ended_at": e} for i, (u, s, e) in enumerate(rows)]
    got = readers.peak_concurrent_readers(table(spark, "reading_sessions", sessions))
    assert {x.day: (x.peak_readers, x.peak_start) for x in got.collect()} == want and len(want) > 5
    # two touching halves of every session change nothing
    halves = [{**s, "session_id": s["session_id"] + part, "started_at": a, "ended_at": b} for s in sessions
              if s["ended_at"] and s["ended_at"] > s["started_at"]
              for middle in [s["started_at"] + (s["ended_at"] - s["started_at"]) / 2]
              for part, a, b in (("a", s["started_at"], middle), ("b", middle, s["ended_at"]))]
    again = readers.peak_concurrent_readers(table(spark, "reading_sessions", halves + sessions))
    assert sorted(again.collect()) == sorted(got.collect())
    assert readers.peak_concurrent_readers(table(spark, "reading_sessions", [])).count() == 0


def test_earned_revenue_adds_up_to_what_was_billed(spark):
    r = random.Random(9)
    day = lambda: r.choice([None, *[START.date() + dt.timedelta(days=r.randint(0, 150)) for _ in range(9)]])
    rows = [{"payment_id": f"P{i}", "status": r.choice(["success", "success", "failed", None]), "amount": r.choice([9.99, 19.99, 0.01, None]),
             "currency": r.choice(["EUR", "USD", None]), "billing_period_start": day(), "billing_period_end": day()} for i in range(300)]
    got = billing.deferred_revenue(table(spark, "payments", rows)).collect()
    for currency in ("EUR", "USD", None):
        paid = [p for p in rows if p["status"] == "success" and p["amount"] and p["currency"] == currency]
        mine = [x for x in got if x.currency == currency]
        dated = sorted((x for x in mine if x.month), key=lambda x: x.month)
        assert abs(sum(x.billed for x in mine) - sum(p["amount"] for p in paid)) < 1e-6
        assert abs(sum(x.billed for x in dated) - sum(x.earned for x in dated)) < 1e-6
        assert dated[-1].deferred == 0 and all(x.deferred >= 0 for x in dated)
        assert [(x.earned, x.deferred) for x in mine if not x.month] == [(None, None)]
