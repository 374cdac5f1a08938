"""The warehouse's declared data checks and the reports built from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern import schemas
from lectern.functions import surrogate_key
from lectern.operators import quality as q

# Allowed values declared for the loaded raw tables. The author nationality
# list is the declared staging list of 22 country codes.
AUTHOR_NATIONALITIES = ["RU", "KR", "CL", "AT", "AR", "BR", "PL", "EG", "DE", "UA", "ES",
                        "SG", "US", "NZ", "NL", "IN", "CA", "FR", "MX", "ZA", "NG", "IT"]
DEVICE_TYPES = ["mobile", "desktop", "tablet", "e-reader"]
PLAN_TYPES = ["free", "basic", "premium"]
PAYMENT_STATUSES = ["success", "failed", "refunded"]
RATINGS = [1, 2, 3, 4, 5]

ACCEPTED_VALUE_CHECKS = [
    ("authors", "nationality", AUTHOR_NATIONALITIES),
    ("users", "device_type", DEVICE_TYPES),
    ("subscriptions", "plan_type", PLAN_TYPES),
    ("payments", "status", PAYMENT_STATUSES),
    ("reviews", "rating", RATINGS),
]

RELATIONSHIP_CHECKS = [
    ("books", "author_id", "authors", "author_id"),
    ("books", "genre_id", "genres", "genre_id"),
    ("subscriptions", "user_id", "users", "user_id"),
    ("payments", "user_id", "users", "user_id"),
    ("reading_sessions", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("payments", "subscription_id", "subscriptions", "subscription_id"),
    ("reading_sessions", "book_id", "books", "book_id"),
    ("reviews", "book_id", "books", "book_id"),
]


def unique_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ids occurring more than once in each feed as delivered."""
    return q.union_all([
        q.duplicates(df, schemas.FEEDS[name].key).select(
            F.lit(name).alias("table_name"), "value", "occurrences")
        for name, df in feeds.items()])


def not_null_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every column of every feed."""
    return q.union_all([
        q.null_counts(df).select(F.lit(name).alias("table_name"), "column_name",
                                 "null_rows", "total_rows")
        for name, df in feeds.items()])


def accepted_values_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside each declared list, with counts."""
    return q.union_all([
        q.not_accepted(tables[t], c, vals).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "bad_value", "bad_rows")
        for t, c, vals in ACCEPTED_VALUE_CHECKS])


def relationships_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null foreign keys with no parent."""
    return q.union_all([
        q.orphans(tables[child], col, tables[parent], field).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
            "orphan_value", "orphan_rows")
        for child, col, parent, field in RELATIONSHIP_CHECKS])


# ------------------------------------------------------------- declared suite

COUNTRIES = AUTHOR_NATIONALITIES + ["AU", "BE", "GB", "JP", "NO", "PT", "SE"]
YES_NO = [True, False]
CANCEL_REASONS = ["too_expensive", "not_enough_content", "found_alternative", "technical_issues",
                  "no_longer_needed"]

# surrogate key of each staged table, ahead of the table's own columns
STAGED_KEYS = {"authors": "author_sk", "books": "book_sk", "users": "user_sk",
               "subscriptions": "subscription_sk", "payments": "payment_sk",
               "reading_sessions": "session_sk", "reviews": "review_sk", "genres": "genre_sk",
               "languages": "language_sk", "country_codes": "country_sk",
               "subscription_types": "sub_plan_sk"}

# columns whose values must all differ; none of them may be null either
UNIQUE = {
    "stg_authors": "author_sk author_id", "stg_books": "book_sk book_id",
    "stg_users": "user_sk user_id email", "stg_subscriptions": "subscription_sk subscription_id",
    "stg_payments": "payment_sk payment_id", "stg_reading_sessions": "session_sk",
    "stg_reviews": "review_sk", "stg_genres": "genre_sk", "stg_languages": "language_sk",
    "stg_country_codes": "country_sk",
    "genres": "genre_id genre_name", "languages": "language_code language_name",
    "country_codes": "country_code country_name", "subscription_types": "plan_type",
    "dim_authors": "author_sk author_id", "dim_books": "book_sk book_id",
    "dim_users": "user_sk user_id email username", "dim_date": "date_key",
    "fct_reading_sessions": "session_sk session_id", "fct_reviews": "review_sk review_id",
    "fct_transactions": "transaction_sk", "book_performance": "book_sk book_id",
    "user_stats": "user_sk user_id", "daily_book_stats": "book_dstat_sk",
    "daily_user_stats": "user_dstat_sk",
}

_BOOK = ("author_id title genre_id language_code published_date page_count added_to_platform_at "
         "is_available author_name author_nationality")
_USER = "country_code signup_at birth_year preferred_genres device_type is_active"

# further columns that may not be null
NOT_NULL = {
    "stg_books": "author_id genre_id", "stg_subscriptions": "user_id",
    "stg_payments": "subscription_id user_id", "stg_reading_sessions": "user_id book_id",
    "stg_reviews": "user_id book_id",
    "genres": "description", "country_codes": "region continent",
    "subscription_types": "price description max_books_per_month offline_access priority_support",
    "dim_authors": "name birth_year total_books", "dim_books": _BOOK, "dim_users": _USER,
    "dim_date": "full_date day_of_week_num week_num month_num quarter_num year is_weekday",
    "fct_reading_sessions": "book_sk user_sk start_date_fk started_at ended_at session_duration_min "
                            "pages_read completion_pct device_type",
    "fct_reviews": "user_sk book_sk created_at_date_fk rating is_verified_reader",
    "fct_transactions": "subscription_id user_sk start_date_sk started_at plan_type plan_price "
                        "renewal_type subs_is_active payment_status",
    "book_performance": f"{_BOOK} total_readers total_sessions total_reviews",
    "user_stats": f"{_USER} total_sessions total_pages_read books_started books_completed "
                  "total_reviews lifetime_payments total_failed_payments pages_read_rank "
                  "books_completed_rank revenue_rank",
    "daily_book_stats": "book_sk session_date total_sessions unique_readers total_pages_read",
    "daily_user_stats": "user_sk session_date total_sessions total_pages_read total_min_spent",
}

# allowed values; null is no value and always passes
ACCEPTED = {
    ("stg_authors", "nationality"): AUTHOR_NATIONALITIES, ("stg_users", "device_type"): DEVICE_TYPES,
    ("stg_subscriptions", "plan_type"): PLAN_TYPES, ("stg_payments", "status"): PAYMENT_STATUSES,
    ("stg_reviews", "rating"): RATINGS,
    ("country_codes", "continent"): ["Europe", "Americas", "Asia", "Africa", "Oceania"],
    ("subscription_types", "plan_type"): PLAN_TYPES,
    ("dim_authors", "nationality"): COUNTRIES, ("dim_books", "is_available"): YES_NO,
    ("dim_users", "country_code"): COUNTRIES, ("dim_users", "device_type"): DEVICE_TYPES,
    ("dim_users", "is_active"): YES_NO, ("dim_date", "is_weekday"): YES_NO,
    ("fct_reading_sessions", "device_type"): DEVICE_TYPES, ("fct_reviews", "rating"): RATINGS,
    ("fct_reviews", "is_verified_reader"): YES_NO, ("fct_transactions", "plan_type"): PLAN_TYPES,
    ("fct_transactions", "plan_price"): [0.0, 9.99, 19.99],
    ("fct_transactions", "renewal_type"): ["auto", "manual"],
    ("fct_transactions", "subs_is_active"): YES_NO,
    ("fct_transactions", "subs_cancel_reason"): CANCEL_REASONS,
    ("fct_transactions", "payment_status"): PAYMENT_STATUSES + ["free"],
    ("fct_transactions", "payment_currency"): ["USD", "EUR", "GBP"],
    ("fct_transactions", "payment_method"): ["credit_card", "paypal", "bank_transfer", "debit_card"],
    ("book_performance", "is_available"): YES_NO, ("user_stats", "country_code"): COUNTRIES,
    ("user_stats", "device_type"): DEVICE_TYPES, ("user_stats", "is_active"): YES_NO,
}

# (table, column, parent table, parent column)
REFERENCES = [
    ("stg_books", "author_id", "stg_authors", "author_id"), ("stg_books", "genre_id", "genres", "genre_id"),
    ("stg_subscriptions", "user_id", "stg_users", "user_id"),
    ("stg_payments", "subscription_id", "stg_subscriptions", "subscription_id"),
    ("stg_payments", "user_id", "stg_users", "user_id"),
    ("stg_reading_sessions", "user_id", "stg_users", "user_id"),
    ("stg_reading_sessions", "book_id", "stg_books", "book_id"),
    ("stg_reviews", "user_id", "stg_users", "user_id"), ("stg_reviews", "book_id", "stg_books", "book_id"),
    ("dim_books", "author_id", "dim_authors", "author_id"),
    ("fct_reading_sessions", "book_sk", "dim_books", "book_sk"),
    ("fct_reading_sessions", "user_sk", "dim_users", "user_sk"),
    ("fct_reading_sessions", "start_date_fk", "dim_date", "date_key"),
    ("fct_reviews", "user_sk", "dim_users", "user_sk"), ("fct_reviews", "book_sk", "dim_books", "book_sk"),
    ("fct_reviews", "created_at_date_fk", "dim_date", "date_key"),
    ("fct_transactions", "user_sk", "dim_users", "user_sk"),
    ("fct_transactions", "start_date_sk", "dim_date", "date_key"),
    ("fct_transactions", "end_date_sk", "dim_date", "date_key"),
    ("book_performance", "book_id", "dim_books", "book_id"), ("user_stats", "user_id", "dim_users", "user_id"),
    ("daily_book_stats", "book_sk", "dim_books", "book_sk"), ("daily_user_stats", "user_sk", "dim_users", "user_sk"),
]


def staged(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The loaded tables and lookups among ``tables`` as staged tables: named ``stg_`` and
    led by their surrogate key."""
    return {f"stg_{n}": tables[n].select(surrogate_key(tables[n].columns[0]).alias(sk), *tables[n].columns)
            for n, sk in STAGED_KEYS.items() if n in tables}


def _perhaps_repeated(tables: dict[str, DataFrame]) -> set[tuple[str, str]]:
    """The (table, column) pairs among ``UNIQUE`` of which two values have the same hash. In all
    others no value occurs twice. Only the hashes are shuffled, once for a table: their lowest
    bits number its columns."""
    parts = []
    for t, df in tables.items():
        if columns := UNIQUE.get(t, "").split():
            hashes = [F.when(F.col(c).isNotNull(), F.shiftleft(F.xxhash64(c), 3) + i) for i, c in enumerate(columns)]
            parts.append(df.select(F.explode(F.array(*hashes)).alias("h")).where("h is not null")
                         .groupBy("h").count().where("count > 1")
                         .select(F.lit(t).alias("t"), F.expr("cast(h & 7 as int)").alias("i")).distinct())
    return {(r.t, UNIQUE[r.t].split()[r.i]) for r in q.union_all(parts).collect()} if parts else set()


def _row_checks(table: str, df: DataFrame, unique: list[str]) -> DataFrame | None:
    """Not-null and accepted-value checks of one table in a single pass, with the checks of the
    columns that are known to be ``unique``."""
    found = [(c, "unique", F.lit(0).cast("bigint")) for c in unique]
    found += [(c, "not_null", F.count_if(F.col(c).isNull()))
             for c in f"{UNIQUE.get(table, '')} {NOT_NULL.get(table, '')}".split()]
    found += [(c, "accepted_values", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values)))
              for (t, c), values in ACCEPTED.items() if t == table]
    if not found:
        return None
    row = df.agg(*[agg.alias(f"_c{i}") for i, (_, _, agg) in enumerate(found)])
    stack = ", ".join(f"'{c}', '{name}', _c{i}" for i, (c, name, _) in enumerate(found))
    return row.selectExpr(f"'{table}' AS table_name",
                          f"stack({len(found)}, {stack}) AS (column_name, check_name, failures)")


def suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared check on the given tables: table_name, column_name, check_name and
    failures (failing rows; 0 when it passes).

    ``tables`` maps names to loaded tables, lookups and built tables; checks on tables that
    are absent are left out. All not-null and accepted-value checks of a table share one
    aggregation. Uniqueness is looked up by hashes first; a column in which two are the same
    gets a grouped count of its values. References are anti joins of per-value counts. Pass
    stored tables: each is read several times.
    """
    tables = {**tables, **staged(tables)}
    repeated = _perhaps_repeated(tables)
    rows = [r for t, df in tables.items() if (r := _row_checks(
        t, df, [c for c in UNIQUE.get(t, "").split() if (t, c) not in repeated])) is not None]

    def one(table: str, column: str, check: str, bad: DataFrame, count: str) -> DataFrame:
        return bad.agg(F.coalesce(F.sum(count), F.lit(0)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), "failures")

    rows += [one(t, c, "unique", q.duplicates(df, c), "occurrences")
             for t, df in tables.items() for c in UNIQUE.get(t, "").split() if (t, c) in repeated]
    rows += [one(child, col, f"relationships:{parent}.{field}",
                 q.orphans(tables[child], col, tables[parent], field), "orphan_rows")
             for child, col, parent, field in REFERENCES if child in tables and parent in tables]
    return q.union_all([r.withColumn("failures", F.col("failures").cast("bigint")) for r in rows])
