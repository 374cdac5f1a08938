"""Erasing soft-deleted users from every stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import surrogate_key
from lectern.plans.corrections import STANDING
from lectern.plans.history import DATED, HISTORY
from lectern.plans.loads import ERASED_USERS, versions_table
from lectern.plans.refresh import DATE_PART
from lectern.sources.store import TableStore

RAW = ["users", "subscriptions", "payments", "reading_sessions", "reviews"]
KEPT_VERSIONS = [*[versions_table(t) for t in ("users", "subscriptions", "payments")], DATED, STANDING]
BUILT = ["dim_users", HISTORY, "fct_reading_sessions", "fct_reviews", "fct_transactions",
         "daily_user_stats", "user_stats"]
ORDERS = {"fct_reading_sessions": [DATE_PART], "fct_reviews": [DATE_PART],
              "daily_user_stats": ["session_date"]}


def _remove(store: TableStore, name: str, erased: DataFrame) -> tuple[int, int]:
    """Remove the rows of erased users from a table; rows removed and left. A table without
    such rows is not written."""
    table = store.read(name)
    key = "user_id" if "user_id" in table.columns else "user_sk"
    ids = erased.select(F.col("user_id") if key == "user_id" else surrogate_key("user_id").alias(key))
    gone = table.join(ids, key, "left_semi").count()
    left = table.count() - gone
    if gone:
        store.write(name, table.join(ids, key, "left_anti").select(*table.columns), ORDERS.get(name))
    return gone, left


def erase_deleted_users(store: TableStore) -> DataFrame:
    """Remove every row of users whose stored row has a ``deleted_at``, from the raw tables, their
    kept versions and all tables built from them. One row per raw table: table_name,
    rows_removed, rows_left.

    The ids are stored first. Loads leave out their rows from then on, and a run that stopped
    half-way is completed by the next one. Rows with another or no user stay as they are.
    """
    deleted = store.read("users").where("deleted_at is not null").select("user_id").distinct()
    if store.exists(ERASED_USERS):
        deleted = deleted.join(store.read(ERASED_USERS), "user_id", "left_anti")
    store.append(ERASED_USERS, deleted)
    erased = store.read(ERASED_USERS)
    counts = {name: _remove(store, name, erased)
              for name in [*BUILT, *KEPT_VERSIONS, *RAW] if store.exists(name)}
    return store.spark.createDataFrame([(name, *counts[name]) for name in RAW if name in counts],
                                       "table_name string, rows_removed bigint, rows_left bigint")
