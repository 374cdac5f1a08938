"""User history: every state a user has had, with the dates it held.

The user dimension shows users as they are now. Facts that must be read as of their own
time (the plan's country prices, the device a reader had) join this table on the user and
``valid_from <= day < valid_to`` instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions import surrogate_key
from lectern.operators import incremental as inc
from lectern.plans.loads import without_erased
from lectern.sources.store import TableStore

HISTORY = "dim_users_history"
DATED = "users__dated"      # the version that stands for each user and date
SPEC = schemas.FEEDS["users"]


def dated_versions(versions: DataFrame) -> DataFrame:
    """One version per user and date of change: the largest by its remaining columns in table
    order, nulls smallest."""
    others = [c for c in SPEC.columns if c not in (SPEC.key, SPEC.cursor)]
    return (versions.groupBy(SPEC.key, SPEC.cursor).agg(F.max(F.struct(*others)).alias("_v"))
            .select(SPEC.key, *[F.col(f"_v.{c}").alias(c) for c in others], SPEC.cursor))


def periods(dated: DataFrame) -> DataFrame:
    """The periods of ``dated_versions``: one row per change, without gaps or overlaps. A version
    equal to the one before it only prolongs that one's period."""
    by_date = Window.partitionBy(SPEC.key).orderBy(SPEC.cursor)
    others = [c for c in SPEC.columns if c not in (SPEC.key, SPEC.cursor)]
    before = F.lag(F.struct(*others)).over(by_date)
    changed = dated.withColumn("_same", before.eqNullSafe(F.struct(*others))).where("not _same")
    until = F.lead(SPEC.cursor).over(by_date)
    return changed.select(
        surrogate_key(SPEC.key).alias("user_sk"), SPEC.key, *others,
        F.col(SPEC.cursor).alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def update_history(store: TableStore, batch: DataFrame) -> None:
    """Add a delivery of user versions to the stored history. The users it names get their
    periods anew from all their versions: a new state closes the one before it, and a version
    that arrives late takes its place by date. Repeating a delivery changes nothing."""
    batch = without_erased(store, inc.after_cursor(batch.select(*SPEC.columns), SPEC.cursor,
                                                   schemas.INITIAL_CURSOR))
    if not store.exists(HISTORY):
        store.write(DATED, dated_versions(batch))
        store.write(HISTORY, periods(store.read(DATED)))
        return
    named = batch.select(SPEC.key).distinct()
    known = store.read(DATED)
    fresh = dated_versions(known.join(named, SPEC.key, "left_semi").unionByName(batch)).checkpoint(eager=True)
    store.write(DATED, inc.replace_keys(known, fresh, SPEC.key))
    store.write(HISTORY, inc.replace_keys(store.read(HISTORY), periods(fresh), SPEC.key))
