"""Tables that follow their feeds over many deliveries: user history, corrected sessions,
erased users and unrecovered payments. All rows are made up."""

import datetime as dt
import random

import pytest

from lectern import schemas
from lectern.plans import erasure, history, models, refresh
from lectern.plans.loads import Sources
from lectern.sources.store import TableStore
from lectern.streaming import recovery
from tests.conftest import sf_dir
from tests.test_billing import table
from tests.test_refresh import Stopped, StoppingStore

DAY = dt.date(2024, 3, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def deliveries(r, versions, parts=3):
    """The versions in any order, some twice, cut into several deliveries."""
    versions = [*versions, *r.sample(versions, len(versions) // 4)]
    r.shuffle(versions)
    cuts = sorted(r.sample(range(1, len(versions)), parts - 1))
    return [versions[a:b] for a, b in zip([0, *cuts], [*cuts, len(versions)])]


def test_history_does_not_depend_on_deliveries(spark, tmp_root):
    r = random.Random(1)
    versions = [{"user_id": f"u{r.randint(1, 12)}", "country_code": r.choice(["DE", "DE", "FR", None]), "device_type": r.choice(["mobile", None]),
                 "last_change_at": r.choice([None, *[DAY + dt.timedelta(days=d) for d in range(12)]])} for _ in range(90)]
    store = TableStore(spark, tmp_root)
    for part in deliveries(r, versions):
        history.update_history(store, table(spark, "users", part))
    got = store.read(history.HISTORY)
    assert rows(got) == rows(history.periods(history.dated_versions(table(spark, "users", versions).where("last_change_at is not null"))))
    by_user = {}
    for x in sorted(got.collect(), key=lambda x: x.valid_from):
        by_user.setdefault(x.user_id, []).append(x)
    assert by_user.keys() == {v["user_id"] for v in versions if v["last_change_at"]}
    for user, periods in by_user.items():
        assert [p.valid_to for p in periods] == [*[p.valid_from for p in periods[1:]], None]
        assert [p.is_current for p in periods] == [False] * (len(periods) - 1) + [True]
        for d in range(12):     # each day shows the version that stood on it
            day = DAY + dt.timedelta(days=d)
            known = [v for v in versions if v["user_id"] == user and v["last_change_at"] and v["last_change_at"] <= day]
            at = [p for p in periods if p.valid_from <= day and (p.valid_to is None or day < p.valid_to)]
            assert len(at) == bool(known)
            if known:
                newest = max(v["last_change_at"] for v in known)
                stood = max(((v["country_code"] or "", v["device_type"] or "") for v in known if v["last_change_at"] == newest))
                assert (at[0].country_code or "", at[0].device_type or "") == stood


def test_erased_users_stay_away(spark, tmp_root):
    src, store = Sources(spark, sf_dir("odd")), StoppingStore(spark, tmp_root)
    feeds = {n: src.feed(n).where("user_id < 'USR000000000150' or user_id is null") for n in erasure.RAW}

    def load():
        for name in erasure.RAW:
            refresh.load_feed(spark, store, feeds[name], schemas.FEEDS[name])
        history.update_history(store, feeds["users"])
    load()
    store.write("dim_users", models.dim_users(store.read("users")))
    deleted = {x.user_id for x in store.read("users").where("deleted_at is not null").collect()}
    before = {n: store.read(n).count() for n in erasure.RAW}
    store.after = "payments"
    with pytest.raises(Stopped):
        erasure.erase_deleted_users(store)
    store.after = None
    erasure.erase_deleted_users(store)
    for repeat in range(2):
        left = {n: [x.user_id for x in store.read(n).select("user_id").collect()]
                for n in [*erasure.RAW, "dim_users", history.HISTORY, history.DATED]}
        assert deleted and not any(deleted & set(ids) for ids in left.values())
        assert len(left["users"]) == before["users"] - len(deleted)
        again = erasure.erase_deleted_users(store).collect()
        assert [x.table_name for x in again] == erasure.RAW
        assert all(x.rows_removed == 0 and x.rows_left == len(left[x.table_name]) for x in again)
        load()


def test_alerts_do_not_depend_on_the_order_of_deliveries(spark, tmp_root):
    r = random.Random(3)
    versions = [{"payment_id": f"P{r.randint(1, 40)}", "subscription_id": r.choice(["S1", "S2", None]), "amount": r.choice([1.0, 2.0, None]),
                 "status": r.choice(["failed", "failed", "success", "pending"]),
                 "last_change_at": r.choice([None, *[dt.datetime(2024, 3, d, 5) for d in range(1, 29)]])} for _ in range(110)]
    week, want = dt.timedelta(days=7), set()
    now = max(v["last_change_at"] for v in versions if v["last_change_at"])
    for p in {v["payment_id"] for v in versions}:
        own = [v for v in versions if v["payment_id"] == p and v["last_change_at"]]
        failed = min((v["last_change_at"] for v in own if v["status"] == "failed"), default=None)
        if failed and failed + week <= now and not any(v["status"] == "success" and failed <= v["last_change_at"] <= failed + week for v in own):
            first = max([v for v in own if v["status"] == "failed" and v["last_change_at"] == failed],
                        key=lambda v: (v["subscription_id"] or "", v["amount"] or 0))
            want.add((p, first["subscription_id"], None, first["amount"], failed))
    store, landing = TableStore(spark, f"{tmp_root}/wh"), f"{tmp_root}/landing"
    for part in deliveries(r, versions):        # each run goes on where the one before it stopped
        table(spark, "payments", part).coalesce(1).write.mode("append").parquet(landing)
        recovery.watch_payments(spark, landing, store, f"{tmp_root}/checkpoint")
    assert {tuple(x) for x in recovery.unrecovered_payments(store).collect()} == want and len(want) > 3
