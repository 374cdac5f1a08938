"""Declared schemas of the raw tables and lookups, and how each feed loads.

The raw tables keep one row per key. ``FeedSpec`` says which column is the key,
which is the load cursor, which columns are fixed at first insert and which
later versions overwrite.
"""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "float": FloatType(), "boolean": BooleanType(),
    "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def ddl(text: str) -> StructType:
    """A flat schema from 'name type, name type, ...' (atomic types only), so
    schemas can be declared without a running session."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


AUTHORS = ddl(
    "author_id string, name string, nationality string, birth_year int, "
    "bio_snippet string, added_at date"
)
BOOKS = ddl(
    "book_id string, author_id string, title string, genre_id string, "
    "language_code string, published_date date, page_count int, "
    "added_to_platform_at date, is_available boolean"
)
USERS = ddl(
    "user_id string, email string, username string, country_code string, "
    "signup_at timestamp_ntz, birth_year int, preferred_genres string, "
    "device_type string, is_active boolean, deleted_at timestamp_ntz, "
    "last_change_at date"
)
SUBSCRIPTIONS = ddl(
    "subscription_id string, user_id string, plan_type string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, price double, "
    "payment_method string, renewal_type string, is_active boolean, "
    "cancel_reason string, last_change_at date"
)
PAYMENTS = ddl(
    "payment_id string, subscription_id string, user_id string, "
    "paid_at timestamp_ntz, amount double, currency string, "
    "payment_method string, status string, billing_period_start date, "
    "billing_period_end date, last_change_at timestamp_ntz"
)
READING_SESSIONS = ddl(
    "session_id string, user_id string, book_id string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, pages_read int, "
    "device_type string, completion_pct double"
)
REVIEWS = ddl(
    "review_id string, user_id string, book_id string, rating int, "
    "review_text string, created_at timestamp_ntz, is_verified_reader boolean"
)

GENRES = ddl("genre_id string, genre_name string, description string")
LANGUAGES = ddl("language_code string, language_name string")
COUNTRY_CODES = ddl(
    "country_code string, country_name string, region string, continent string"
)
SUBSCRIPTION_TYPES = ddl(
    "plan_type string, price float, description string, "
    "max_books_per_month int, offline_access boolean, priority_support boolean"
)

LOOKUPS: dict[str, StructType] = {
    "genres": GENRES,
    "languages": LANGUAGES,
    "country_codes": COUNTRY_CODES,
    "subscription_types": SUBSCRIPTION_TYPES,
}


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed loads.

    mode "upsert": a later version overwrites ``update_cols``; all other
    columns keep the values of the first loaded version.
    mode "insert": the first loaded version wins and never changes.
    """

    name: str
    schema: StructType
    key: str
    cursor: str
    mode: str
    update_cols: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _all_but(schema: StructType, *fixed: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in fixed)


FEEDS: dict[str, FeedSpec] = {
    s.name: s
    for s in [
        FeedSpec("authors", AUTHORS, "author_id", "added_at", "upsert",
                 ("name", "nationality", "bio_snippet")),
        FeedSpec("books", BOOKS, "book_id", "added_to_platform_at", "upsert",
                 ("title", "genre_id", "language_code", "is_available")),
        FeedSpec("users", USERS, "user_id", "last_change_at", "upsert",
                 _all_but(USERS, "user_id", "signup_at", "birth_year")),
        FeedSpec("subscriptions", SUBSCRIPTIONS, "subscription_id", "last_change_at",
                 "upsert", _all_but(SUBSCRIPTIONS, "subscription_id", "user_id", "started_at")),
        FeedSpec("payments", PAYMENTS, "payment_id", "last_change_at", "upsert",
                 ("status", "last_change_at")),
        FeedSpec("reading_sessions", READING_SESSIONS, "session_id", "ended_at", "insert"),
        FeedSpec("reviews", REVIEWS, "review_id", "created_at", "insert"),
    ]
}

# Cursor a first load starts after: every row with a later cursor value loads.
INITIAL_CURSOR = "2000-01-01"
