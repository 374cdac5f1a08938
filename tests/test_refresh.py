"""The refresh jobs end in the same tables wherever they are stopped."""

import os
import time

import pytest
from pyspark.sql import functions as F

from lectern import schemas
from lectern.config import stored
from lectern.functions import wall_clock
from lectern.operators.incremental import after_cursor
from lectern.plans import models, refresh
from lectern.plans.loads import Sources
from lectern.plans.warehouse import Warehouse
from lectern.sources.store import TableStore
from tests.conftest import sf_dir


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store that fails right after it has written the named table."""
    after = None

    def write(self, name, *args, **kwargs):
        path = super().write(name, *args, **kwargs)
        if name == self.after:
            raise Stopped
        return path


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_hourly_refresh_survives_a_stop_after_each_write(spark, tmp_root):
    d = sf_dir("sf0.001")
    src, store = Sources(spark, d), StoppingStore(spark, f"{tmp_root}/wh")

    def until(cut):
        def read(name):
            df, cursor = src.feed(name), schemas.FEEDS[name].cursor
            return df.where(F.col(cursor).cast("timestamp_ntz") < wall_clock(cut)) if cut else df
        return read

    refresh.refresh_daily(spark, src.feed, src.lookup, store)
    refresh.refresh_hourly(spark, until("2024-03-01"), store)
    for cut, table in (("2024-05-01", "touched_days"), ("2024-07-01", "fct_transactions"),
                       ("2024-09-01", "daily_book_stats"), ("2024-11-01", "daily_user_stats")):
        store.after = table
        with pytest.raises(Stopped):
            refresh.refresh_hourly(spark, until(cut), store)
        store.after = None
    refresh.refresh_hourly(spark, src.feed, store)
    whole = Warehouse(spark, d)
    for name in ("fct_reading_sessions", "fct_reviews", "fct_transactions", "daily_book_stats", "daily_user_stats"):
        assert _same(getattr(whole, name), store.read(name)), name


def test_cursor_reads_the_same_in_any_time_zone(spark):
    df = spark.createDataFrame([(f"2024-07-01 0{h}:00:00",) for h in range(5)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    zone = os.environ.get("TZ")
    try:
        for name in ("America/New_York", "UTC", "Asia/Tokyo"):
            os.environ["TZ"] = name
            time.tzset()
            assert after_cursor(df, "t", "2024-07-01", inclusive=True).count() == 5
            assert after_cursor(df, "t", "2024-07-01T02:00:00").count() == 2
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()


def test_an_increment_is_compared_with_open_rows_only(spark, tmp_root, monkeypatch):
    sizes = {}

    def counted(df, purpose):
        out = stored(df, purpose)
        sizes[purpose] = out.count()
        return out

    monkeypatch.setattr(refresh, "scratch", counted)
    src, store = Sources(spark, sf_dir("sf0.001")), TableStore(spark, f"{tmp_root}/open")
    spec, feed = schemas.FEEDS["reading_sessions"], src.feed("reading_sessions")
    users, books = models.dim_users(src.users), models.dim_books(src.books, src.authors)
    for rows in (feed.where(F.col("ended_at") < wall_clock("2024-07-01")), feed):
        refresh.load_feed(spark, store, rows, spec)
        refresh.update_fact(store, "fct_reading_sessions", spec,
                            lambda raw: models.fct_reading_sessions(raw, users, books), "started_at")
        store.save_cursor("fct_reading_sessions.complete", store.read_cursor(spec.name))
    fact = store.read("fct_reading_sessions")
    assert _same(models.fct_reading_sessions(src.sessions, users, books), fact)
    gaps = fact.where("user_sk is null or book_sk is null").count()
    assert sizes["fct_reading_sessions-open"] <= gaps + 10 < fact.count()
