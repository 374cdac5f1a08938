"""Reference SQL (DuckDB dialect) stating what the warehouse jobs return.

Each constant is a complete query over the feed and lookup tables registered
as views under their own names. The tests run these in DuckDB and compare the
Spark results with them. They restate the rules independently of the Spark
plans: loads are written with window functions, not struct aggregates.
"""

from lectern import schemas

_NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
_CAL_START = "DATE '2019-01-01'"
_CAL_END = "DATE '2030-12-31'"


def _since(spec: schemas.FeedSpec) -> str:
    dtype = spec.schema[spec.cursor].dataType.simpleString()
    if dtype == "date":
        return "DATE '2000-01-01'"
    return "TIMESTAMP '2000-01-01 00:00:00'"


def _loaded_cte(spec: schemas.FeedSpec) -> str:
    """CTE ``loaded_<name>``: the feed applied to an empty table."""
    cols = spec.columns
    others = [c for c in cols if c not in (spec.key, spec.cursor)]
    sel = ", ".join(cols)
    v = f"SELECT DISTINCT {sel} FROM {spec.name} WHERE {spec.cursor} > {_since(spec)}"
    if spec.mode == "insert":
        order = ", ".join([f"{spec.cursor} ASC"] + [f"{c} ASC NULLS FIRST" for c in others])
        return (f"loaded_{spec.name} AS (SELECT {sel} FROM (SELECT *, row_number() OVER "
                f"(PARTITION BY {spec.key} ORDER BY {order}) AS rn FROM ({v})) WHERE rn = 1)")
    tie = [f"{c} DESC NULLS LAST" for c in others]
    first = ", ".join([f"{spec.cursor} ASC"] + tie)
    last = ", ".join([f"{spec.cursor} DESC"] + tie)
    pick = ", ".join(
        f"f.{c}" if (c == spec.key or c not in spec.update_cols) else f"l.{c}" for c in cols)
    return (
        f"{spec.name}_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"{spec.key} ORDER BY {first}) AS rn FROM ({v})) WHERE rn = 1), "
        f"{spec.name}_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
        f"{spec.key} ORDER BY {last}) AS rn FROM ({v})) WHERE rn = 1), "
        f"loaded_{spec.name} AS (SELECT {pick} FROM {spec.name}_first f JOIN "
        f"{spec.name}_last l ON f.{spec.key} = l.{spec.key})"
    )


LOADED = {name: _loaded_cte(spec) for name, spec in schemas.FEEDS.items()}


def _cal(expr: str) -> str:
    return (f"CASE WHEN CAST({expr} AS DATE) BETWEEN {_CAL_START} AND {_CAL_END} "
            f"THEN CAST(CAST({expr} AS DATE) AS TIMESTAMP) END")


def _sk2(a: str, b: str) -> str:
    return (f"md5(coalesce(CAST({a} AS VARCHAR), '{_NULL_TOKEN}') || '-' || "
            f"coalesce(CAST({b} AS VARCHAR), '{_NULL_TOKEN}'))")


def _minutes(s: str, e: str) -> str:
    return (f"CAST(floor(epoch_us({e}) / 60000000) - floor(epoch_us({s}) / 60000000) "
            f"AS BIGINT)")


def _with(*names: str) -> str:
    return "WITH " + ", ".join([LOADED[n] for n in names])


def _r2(x: str) -> str:
    return f"round(({x}) * 100) / 100"


DIM_USERS = "dim_users AS (SELECT md5(user_id) AS user_sk, * FROM loaded_users)"
DIM_BOOKS = (
    "dim_books AS (SELECT md5(b.book_id) AS book_sk, b.*, a.name AS author_name, "
    "a.nationality AS author_nationality FROM loaded_books b LEFT JOIN loaded_authors a "
    "ON b.author_id = a.author_id)")
FCT_SESSIONS = (
    "fct_reading_sessions AS (SELECT md5(s.session_id) AS session_sk, s.session_id, "
    "b.book_sk, u.user_sk, " + _cal("s.started_at") + " AS start_date_fk, s.started_at, "
    "s.ended_at, " + _minutes("s.started_at", "s.ended_at") + " AS session_duration_min, "
    "s.pages_read, s.completion_pct, s.device_type FROM loaded_reading_sessions s "
    "LEFT JOIN dim_users u ON s.user_id = u.user_id "
    "LEFT JOIN dim_books b ON s.book_id = b.book_id)")
FCT_REVIEWS = (
    "fct_reviews AS (SELECT md5(r.review_id) AS review_sk, r.review_id, u.user_sk, "
    "b.book_sk, " + _cal("r.created_at") + " AS created_at_date_fk, r.created_at, r.rating, "
    "r.review_text, r.is_verified_reader FROM loaded_reviews r "
    "LEFT JOIN dim_users u ON r.user_id = u.user_id "
    "LEFT JOIN dim_books b ON r.book_id = b.book_id)")
FCT_TRANSACTIONS = (
    "fct_transactions AS (SELECT " + _sk2("md5(s.subscription_id)", "md5(p.payment_id)")
    + " AS transaction_sk, s.subscription_id, p.payment_id, u.user_sk, "
    + _cal("s.started_at") + " AS start_date_sk, " + _cal("s.ended_at") + " AS end_date_sk, "
    "s.started_at, s.plan_type, s.price AS plan_price, s.renewal_type, "
    "s.is_active AS subs_is_active, s.cancel_reason AS subs_cancel_reason, "
    "coalesce(p.status, 'free') AS payment_status, p.amount AS payment_amount, "
    "p.currency AS payment_currency, p.payment_method, p.billing_period_start, "
    "p.billing_period_end FROM loaded_subscriptions s "
    "LEFT JOIN loaded_payments p ON s.subscription_id = p.subscription_id "
    "LEFT JOIN dim_users u ON s.user_id = u.user_id)")
ALL_LOADS = _with("authors", "books", "users", "subscriptions", "payments",
                  "reading_sessions", "reviews")
WAREHOUSE = ", ".join([ALL_LOADS, DIM_USERS, DIM_BOOKS, FCT_SESSIONS, FCT_REVIEWS,
                       FCT_TRANSACTIONS])

LOAD_SQL = {f"load_{'sessions' if n == 'reading_sessions' else n}":
            f"{_with(n)} SELECT * FROM loaded_{n}" for n in schemas.FEEDS}

CONFORM_BOOKS_SQL = ("SELECT " + ", ".join(schemas.FEEDS["books"].columns) + " FROM books")

SURROGATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{n}' AS table_name, {s.key} AS natural_id, md5({s.key}) AS sk "
    f"FROM {n} WHERE {s.key} IS NOT NULL" for n, s in schemas.FEEDS.items())

SEED_SURROGATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {sc.fields[0].name} AS key_value, "
    f"md5({sc.fields[0].name}) AS sk FROM {n}" for n, sc in schemas.LOOKUPS.items())

DIM_USERS_SQL = f"{ALL_LOADS}, {DIM_USERS} SELECT * FROM dim_users"
DIM_BOOKS_SQL = f"{ALL_LOADS}, {DIM_BOOKS} SELECT * FROM dim_books"
DIM_AUTHORS_SQL = (
    f"{ALL_LOADS} SELECT md5(a.author_id) AS author_sk, a.*, "
    "(SELECT count(*) FROM loaded_books b WHERE b.author_id = a.author_id) AS total_books "
    "FROM loaded_authors a")
DIM_DATE_SQL = (
    "SELECT CAST(d AS TIMESTAMP) AS date_key, strftime(d, '%Y-%m-%d') AS full_date, "
    "CAST(dayofweek(d) AS BIGINT) AS day_of_week_num, CAST(weekofyear(d) AS BIGINT) AS "
    "week_num, CAST(month(d) AS BIGINT) AS month_num, CAST(quarter(d) AS BIGINT) AS "
    "quarter_num, CAST(year(d) AS BIGINT) AS year, dayofweek(d) BETWEEN 1 AND 5 AS "
    "is_weekday FROM (SELECT CAST(unnest(generate_series(DATE '2019-01-01', "
    "DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS d)")
FCT_READING_SESSIONS_SQL = f"{WAREHOUSE} SELECT * FROM fct_reading_sessions"
FCT_REVIEWS_SQL = f"{WAREHOUSE} SELECT * FROM fct_reviews"
FCT_TRANSACTIONS_SQL = f"{WAREHOUSE} SELECT * FROM fct_transactions"
DAILY_BOOK_STATS_SQL = (
    f"{WAREHOUSE} SELECT " + _sk2("book_sk", "CAST(started_at AS DATE)")
    + " AS book_dstat_sk, book_sk, CAST(started_at AS DATE) AS session_date, count(*) AS "
    "total_sessions, count(DISTINCT user_sk) AS unique_readers, sum(pages_read) AS "
    "total_pages_read FROM fct_reading_sessions GROUP BY book_sk, CAST(started_at AS DATE)")
DAILY_USER_STATS_SQL = (
    f"{WAREHOUSE} SELECT " + _sk2("user_sk", "CAST(started_at AS DATE)")
    + " AS user_dstat_sk, user_sk, CAST(started_at AS DATE) AS session_date, count(*) AS "
    "total_sessions, sum(pages_read) AS total_pages_read, sum(session_duration_min) AS "
    "total_min_spent FROM fct_reading_sessions GROUP BY user_sk, CAST(started_at AS DATE)")
REPORT_ROW_COUNTS_SQL = f"{WAREHOUSE}, {DIM_USERS.replace('dim_users AS', 'du AS')} " + \
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {src}" for t, src in [
            ("dim_users", "dim_users"), ("dim_authors", "loaded_authors"),
            ("dim_books", "dim_books"), ("fct_reading_sessions", "fct_reading_sessions"),
            ("fct_reviews", "fct_reviews"), ("fct_transactions", "fct_transactions")])
REPORT_MONTHLY_REVENUE_SQL = (
    f"{WAREHOUSE}, rev AS (SELECT CAST(date_trunc('month', billing_period_start) AS DATE) "
    "AS month, plan_type, sum(CAST(payment_amount AS DECIMAL(18,2))) AS r, "
    "mode() WITHIN GROUP (ORDER BY payment_method) AS top_payment_method "
    "FROM fct_transactions WHERE payment_status = 'success' GROUP BY 1, 2) "
    "SELECT month, plan_type, " + _r2("CAST(r AS DOUBLE)") + " AS total_revenue, "
    + _r2("CAST(r AS DOUBLE) / CAST((SELECT sum(r) FROM rev) AS DOUBLE) * 100")
    + " AS pct_of_total_revenue, top_payment_method FROM rev "
    "ORDER BY month NULLS LAST, plan_type NULLS LAST")


# ----------------------------------------------------------------- analytics

_S = _with("reading_sessions")
_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

MONTHLY_ACTIVE_READERS_SQL = (
    f"{_S} SELECT {_MONTH.format('started_at')} AS month, count(DISTINCT user_id) AS "
    "active_readers, count(*) AS sessions, sum(pages_read) AS pages FROM "
    "loaded_reading_sessions WHERE started_at IS NOT NULL GROUP BY 1")
DAILY_ACTIVE_READERS_SQL = (
    f"{_S}, ud AS (SELECT DISTINCT user_id, CAST(started_at AS DATE) AS day FROM "
    "loaded_reading_sessions WHERE started_at IS NOT NULL AND user_id IS NOT NULL), "
    "days AS (SELECT day, count(*) AS active_readers FROM ud GROUP BY day) "
    "SELECT d.day, d.active_readers, (SELECT count(DISTINCT u.user_id) FROM ud u WHERE "
    "u.day BETWEEN d.day - 6 AND d.day) AS weekly_readers FROM days d")
SIGNUP_COHORT_RETENTION_SQL = (
    f"{_with('users', 'reading_sessions')}, u AS (SELECT user_id, "
    f"{_MONTH.format('signup_at')} AS cohort_month FROM loaded_users WHERE signup_at IS NOT "
    "NULL), sz AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1), "
    f"a AS (SELECT DISTINCT user_id, {_MONTH.format('started_at')} AS m FROM "
    "loaded_reading_sessions WHERE started_at IS NOT NULL AND user_id IS NOT NULL) "
    "SELECT u.cohort_month, CAST(date_diff('month', u.cohort_month, a.m) AS INTEGER) AS "
    "months_since_signup, sz.cohort_size, count(*) AS retained_users, "
    "count(*) / sz.cohort_size AS retention_rate FROM a JOIN u ON a.user_id = u.user_id "
    "JOIN sz ON u.cohort_month = sz.cohort_month WHERE a.m >= u.cohort_month "
    "GROUP BY 1, 2, 3")
SUBSCRIPTION_CHURN_BY_MONTH_SQL = (
    f"{_with('subscriptions')} SELECT {_MONTH.format('ended_at')} AS month, plan_type, "
    "cancel_reason, count(*) AS ended_subscriptions, count(DISTINCT user_id) AS ended_users "
    "FROM loaded_subscriptions WHERE ended_at IS NOT NULL AND is_active = false "
    "GROUP BY 1, 2, 3")
ACTIVE_SUBSCRIPTIONS_AS_OF_SQL = (
    f"{_with('subscriptions')} SELECT plan_type, count(*) AS active_subscriptions, "
    "count(DISTINCT user_id) AS active_users, CAST(sum(CAST(price AS DECIMAL(18,2))) AS "
    "DOUBLE) AS list_value FROM loaded_subscriptions WHERE started_at <= TIMESTAMP "
    "'2024-12-31 23:59:59' AND (ended_at IS NULL OR ended_at > TIMESTAMP "
    "'2024-12-31 23:59:59') GROUP BY 1")
MONTHLY_RECURRING_REVENUE_SQL = (
    f"{_with('subscriptions')}, months AS (SELECT CAST(unnest(generate_series(DATE "
    "'2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS month) "
    "SELECT m.month, s.plan_type, count(*) AS subscriptions, CAST(sum(CAST(s.price AS "
    "DECIMAL(18,2))) AS DOUBLE) AS mrr FROM months m JOIN loaded_subscriptions s ON "
    "s.started_at <= CAST(m.month AS TIMESTAMP) AND (s.ended_at IS NULL OR s.ended_at > "
    "CAST(m.month AS TIMESTAMP)) GROUP BY 1, 2")
PAYMENT_FAILURE_RATES_SQL = (
    f"{_with('payments')} SELECT {_MONTH.format('paid_at')} AS month, payment_method, "
    "count(*) AS attempts, count(CASE WHEN status = 'failed' THEN 1 END) AS failed, "
    "count(CASE WHEN status = 'failed' THEN 1 END) / count(*) AS failure_rate "
    "FROM loaded_payments WHERE paid_at IS NOT NULL GROUP BY 1, 2")
REFUND_RATES_BY_PLAN_SQL = (
    f"{_with('payments', 'subscriptions')}, g AS (SELECT s.plan_type, coalesce(sum(CASE "
    "WHEN p.status = 'success' THEN CAST(p.amount AS DECIMAL(18,2)) END), 0) AS c, "
    "coalesce(sum(CASE WHEN p.status = 'refunded' THEN CAST(p.amount AS DECIMAL(18,2)) "
    "END), 0) AS r FROM loaded_payments p JOIN loaded_subscriptions s ON p.subscription_id "
    "= s.subscription_id GROUP BY 1) SELECT plan_type, CAST(c AS DOUBLE) AS collected, "
    "CAST(r AS DOUBLE) AS refunded, CAST(r AS DOUBLE) / nullif(CAST(c + r AS DOUBLE), 0) "
    "AS refund_share FROM g")
GENRE_MONTHLY_SHARE_SQL = (
    f"{_with('reading_sessions', 'books')}, g AS (SELECT "
    f"{_MONTH.format('s.started_at')} AS month, b.genre_id, count(*) AS sessions, "
    "count(DISTINCT s.user_id) AS readers FROM loaded_reading_sessions s LEFT JOIN "
    "loaded_books b ON s.book_id = b.book_id WHERE s.started_at IS NOT NULL GROUP BY 1, 2) "
    "SELECT month, genre_id, sessions, readers, sessions / sum(sessions) OVER "
    "(PARTITION BY month) * 100 AS share_pct FROM g")
LANGUAGE_ENGAGEMENT_SQL = (
    f"{_with('reading_sessions', 'books')} SELECT b.language_code, "
    "(SELECT language_name FROM languages l WHERE l.language_code = b.language_code) AS "
    "language_name, count(DISTINCT s.book_id) AS books_read, count(DISTINCT s.user_id) AS "
    "readers, count(*) AS sessions, sum(s.pages_read) AS pages FROM "
    "loaded_reading_sessions s LEFT JOIN loaded_books b ON s.book_id = b.book_id "
    "GROUP BY b.language_code")
READING_SESSIONS_BY_GENRE_AND_COUNTRY_SQL = (
    f"{_with('reading_sessions', 'books', 'users')} SELECT b.genre_id, (SELECT genre_name "
    "FROM genres g WHERE g.genre_id = b.genre_id) AS genre_name, u.country_code, (SELECT "
    "continent FROM country_codes c WHERE c.country_code = u.country_code) AS continent, "
    "count(*) AS sessions, count(DISTINCT s.user_id) AS readers, count(DISTINCT s.book_id) "
    "AS books, sum(s.pages_read) AS pages FROM loaded_reading_sessions s LEFT JOIN "
    "loaded_books b ON s.book_id = b.book_id LEFT JOIN loaded_users u ON s.user_id = "
    "u.user_id GROUP BY b.genre_id, u.country_code")
SUBSCRIPTION_LIFECYCLE_SQL = (
    f"{_with('subscriptions', 'payments')}, p AS (SELECT p.*, s.ended_at AS e FROM "
    "loaded_payments p JOIN loaded_subscriptions s ON p.subscription_id = s.subscription_id "
    "WHERE s.ended_at IS NULL OR p.paid_at <= s.ended_at), a AS (SELECT subscription_id, "
    "count(*) AS payments, count(CASE WHEN status = 'success' THEN 1 END) AS collected, "
    "count(CASE WHEN status = 'failed' THEN 1 END) AS failed, count(CASE WHEN status = "
    "'refunded' THEN 1 END) AS refunded, sum(CASE WHEN status = 'success' THEN "
    "CAST(amount AS DECIMAL(18,2)) END) AS ca, sum(CASE WHEN status = 'refunded' THEN "
    "CAST(amount AS DECIMAL(18,2)) END) AS ra, max(paid_at) AS last_paid_at FROM p GROUP "
    "BY subscription_id) SELECT s.subscription_id, s.user_id, s.plan_type, s.started_at, "
    "s.ended_at, s.ended_at IS NOT NULL AS ended, s.cancel_reason, coalesce(a.payments, 0) "
    "AS payments, coalesce(a.collected, 0) AS collected, coalesce(a.failed, 0) AS failed, "
    "coalesce(a.refunded, 0) AS refunded, CAST(coalesce(a.ca, 0) AS DOUBLE) AS "
    "collected_amount, CAST(coalesce(a.ra, 0) AS DOUBLE) AS refunded_amount, "
    "a.last_paid_at FROM loaded_subscriptions s LEFT JOIN a ON s.subscription_id = "
    "a.subscription_id")
DEVICE_USAGE_BY_DAY_SQL = (
    f"{WAREHOUSE}, g AS (SELECT CAST(started_at AS DATE) AS day, device_type, count(*) AS "
    "sessions, count(DISTINCT user_sk) AS readers, sum(session_duration_min) AS minutes "
    "FROM fct_reading_sessions WHERE started_at IS NOT NULL GROUP BY 1, 2) SELECT *, "
    "sessions / sum(sessions) OVER (PARTITION BY day) * 100 AS share_pct FROM g")
BOOK_COMPLETION_FUNNEL_SQL = (
    f"{_S}, p AS (SELECT book_id, user_id, max(completion_pct) AS best, "
    "bool_or(completion_pct = 100) AS done FROM loaded_reading_sessions WHERE user_id IS "
    "NOT NULL AND book_id IS NOT NULL GROUP BY 1, 2) SELECT book_id, count(*) AS started, "
    "count(CASE WHEN best >= 25 THEN 1 END) AS past_25, count(CASE WHEN best >= 50 THEN 1 "
    "END) AS past_50, count(CASE WHEN best >= 75 THEN 1 END) AS past_75, count(CASE WHEN "
    "done THEN 1 END) AS finished FROM p GROUP BY book_id")
READING_STREAKS_SQL = (
    f"{_S}, d AS (SELECT user_id, CAST(started_at AS DATE) AS day, count(*) AS n FROM "
    "loaded_reading_sessions WHERE user_id IS NOT NULL AND started_at IS NOT NULL "
    "GROUP BY 1, 2), g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id "
    "ORDER BY day) AS INTEGER) AS grp FROM d) SELECT user_id, min(day) AS streak_start, "
    "max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days, sum(n) AS sessions "
    "FROM g GROUP BY user_id, grp")
TIME_TO_FIRST_READ_SQL = (
    f"{_with('users', 'reading_sessions')}, u AS (SELECT user_id, signup_at FROM "
    "loaded_users WHERE signup_at IS NOT NULL), f AS (SELECT u.user_id, min(s.started_at) "
    "AS fr FROM u JOIN loaded_reading_sessions s ON s.user_id = u.user_id AND "
    "s.started_at >= u.signup_at GROUP BY 1), x AS (SELECT "
    f"{_MONTH.format('u.signup_at')} AS signup_month, CAST(CAST(f.fr AS DATE) - "
    "CAST(u.signup_at AS DATE) AS BIGINT) AS d FROM u LEFT JOIN f ON u.user_id = "
    "f.user_id) SELECT signup_month, count(*) AS signups, count(d) AS readers, "
    "CAST(quantile_disc(d, 0.5) AS BIGINT) AS median_days, count(CASE WHEN d <= 7 THEN 1 "
    "END) AS within_7_days FROM x GROUP BY 1")
RATING_DISTRIBUTION_SQL = (
    f"{_with('reviews')}, g AS (SELECT book_id, rating, count(*) AS reviews FROM "
    "loaded_reviews WHERE book_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2) "
    "SELECT *, reviews / sum(reviews) OVER (PARTITION BY book_id) AS share FROM g")
REVENUE_BY_COUNTRY_CURRENCY_SQL = (
    f"{_with('payments', 'users')} SELECT u.country_code, p.currency, count(*) AS "
    "payments, count(DISTINCT p.user_id) AS payers, CAST(sum(CAST(p.amount AS "
    "DECIMAL(18,2))) AS DOUBLE) AS amount FROM loaded_payments p LEFT JOIN loaded_users u "
    "ON p.user_id = u.user_id WHERE p.status = 'success' GROUP BY 1, 2")
PLAN_TRANSITIONS_SQL = (
    f"{_with('subscriptions')}, o AS (SELECT user_id, lag(plan_type) OVER (PARTITION BY "
    "user_id ORDER BY started_at, subscription_id) AS from_plan, plan_type AS to_plan, "
    "row_number() OVER (PARTITION BY user_id ORDER BY started_at, subscription_id) AS n "
    "FROM loaded_subscriptions WHERE user_id IS NOT NULL AND started_at IS NOT NULL) "
    "SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT user_id) AS users "
    "FROM o WHERE n > 1 GROUP BY 1, 2")
NEW_BOOK_FIRST_WEEK_SQL = (
    f"{_with('books', 'reading_sessions')} SELECT b.book_id, b.added_to_platform_at, "
    "count(s.session_id) AS sessions, count(DISTINCT s.user_id) AS readers FROM "
    "loaded_books b LEFT JOIN loaded_reading_sessions s ON s.book_id = b.book_id AND "
    "s.started_at >= CAST(b.added_to_platform_at AS TIMESTAMP) AND s.started_at < "
    "CAST(b.added_to_platform_at + 7 AS TIMESTAMP) WHERE b.added_to_platform_at IS NOT "
    "NULL GROUP BY 1, 2")
SESSION_MINUTES_SQL = (
    f"{_with('reading_sessions', 'users')} SELECT s.session_id, "
    + _minutes("s.started_at", "s.ended_at") + " AS minutes, CAST(CAST(s.started_at AS "
    "DATE) - CAST(u.signup_at AS DATE) AS BIGINT) AS days_since_signup FROM "
    "loaded_reading_sessions s LEFT JOIN loaded_users u ON s.user_id = u.user_id")
REVIEWS_WITHOUT_READING_SQL = (
    f"{_with('reviews', 'reading_sessions')} SELECT r.review_id, r.user_id, r.book_id, "
    "r.is_verified_reader FROM loaded_reviews r WHERE r.user_id IS NOT NULL AND r.book_id "
    "IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_reading_sessions s WHERE s.user_id = "
    "r.user_id AND s.book_id = r.book_id)")
PAID_SUBSCRIPTIONS_WITHOUT_PAYMENT_SQL = (
    f"{_with('subscriptions', 'payments')} SELECT subscription_id, user_id, plan_type, "
    "started_at, is_active FROM loaded_subscriptions s WHERE plan_type IN ('basic', "
    "'premium') AND NOT EXISTS (SELECT 1 FROM loaded_payments p WHERE p.subscription_id = "
    "s.subscription_id)")
READ_CHANGED_ROWS_SQL = (
    "SELECT " + ", ".join(schemas.FEEDS["users"].columns) + " FROM users WHERE "
    "last_change_at > DATE '2024-06-30'")
SESSIONS_AFTER_HIGH_WATER_SQL = (
    f"{_S} SELECT * FROM loaded_reading_sessions WHERE started_at > (SELECT "
    "max(started_at) FROM loaded_reading_sessions WHERE started_at < TIMESTAMP "
    "'2024-07-01 00:00:00') OR (SELECT max(started_at) FROM loaded_reading_sessions WHERE "
    "started_at < TIMESTAMP '2024-07-01 00:00:00') IS NULL")

# ------------------------------------------------------------------ checks

_FEED_KEYS = {n: s.key for n, s in schemas.FEEDS.items()}

DQ_UNIQUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({k} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {n} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for n, k in _FEED_KEYS.items())
_RAW_COLUMNS = {n: s.columns + (["genre", "language"] if n == "books" else [])
                for n, s in schemas.FEEDS.items()}
DQ_NOT_NULL_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_rows, "
    f"count(*) AS total_rows FROM {n}" for n, cols in _RAW_COLUMNS.items() for c in cols)
_ACCEPTED = [
    ("authors", "nationality", "'RU','KR','CL','AT','AR','BR','PL','EG','DE','UA','ES',"
     "'SG','US','NZ','NL','IN','CA','FR','MX','ZA','NG','IT'"),
    ("users", "device_type", "'mobile','desktop','tablet','e-reader'"),
    ("subscriptions", "plan_type", "'free','basic','premium'"),
    ("payments", "status", "'success','failed','refunded'"),
    ("reviews", "rating", "1,2,3,4,5"),
]
DQ_ACCEPTED_VALUES_REPORT_SQL = ALL_LOADS + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS bad_value, "
    f"count(*) AS bad_rows FROM loaded_{t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) "
    f"GROUP BY {c}" for t, c, vals in _ACCEPTED)
_RELS = [("books", "author_id", "loaded_authors", "author_id"),
         ("books", "genre_id", "genres", "genre_id"),
         ("subscriptions", "user_id", "loaded_users", "user_id"),
         ("payments", "user_id", "loaded_users", "user_id"),
         ("reading_sessions", "user_id", "loaded_users", "user_id"),
         ("reviews", "user_id", "loaded_users", "user_id"),
         ("payments", "subscription_id", "loaded_subscriptions", "subscription_id"),
         ("reading_sessions", "book_id", "loaded_books", "book_id"),
         ("reviews", "book_id", "loaded_books", "book_id")]
DQ_RELATIONSHIPS_REPORT_SQL = ALL_LOADS + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS child_table, '{c}' AS child_column, CAST({c} AS VARCHAR) AS "
    f"orphan_value, count(*) AS orphan_rows FROM loaded_{t} x WHERE {c} IS NOT NULL AND NOT "
    f"EXISTS (SELECT 1 FROM {p} y WHERE y.{f} = x.{c}) GROUP BY {c}"
    for t, c, p, f in _RELS)
ORPHAN_FACT_KEYS_SQL = WAREHOUSE + " " + " UNION ALL ".join(
    f"SELECT '{t}' AS fact_name, '{c}' AS column_name, count(*) - count({c}) AS null_rows "
    f"FROM {t}" for t, cols in [
        ("fct_reading_sessions", ["user_sk", "book_sk", "start_date_fk"]),
        ("fct_reviews", ["user_sk", "book_sk", "created_at_date_fk"]),
        ("fct_transactions", ["user_sk", "start_date_sk"])] for c in cols)
VALIDATE_SESSIONS_SQL = (
    f"{_with('users', 'books')}, r AS (SELECT s.session_id, list_sort(list_distinct("
    "list_filter([CASE WHEN s.user_id IS NULL THEN 'null_user' END, CASE WHEN s.user_id IS "
    "NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_users u WHERE u.user_id = s.user_id) "
    "THEN 'unknown_user' END, CASE WHEN s.book_id IS NULL THEN 'null_book' END, CASE WHEN "
    "s.book_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_books b WHERE b.book_id = "
    "s.book_id) THEN 'unknown_book' END, CASE WHEN s.ended_at IS NULL THEN 'open' END, "
    "CASE WHEN s.ended_at < s.started_at THEN 'negative_duration' END, CASE WHEN "
    "s.pages_read IS NULL OR s.pages_read < 0 THEN 'bad_pages' END, CASE WHEN "
    "s.completion_pct IS NULL OR s.completion_pct < 0 OR s.completion_pct > 100 THEN "
    "'bad_completion' END, CASE WHEN s.device_type IS NOT NULL AND s.device_type NOT IN "
    "('mobile','desktop','tablet','e-reader') THEN 'bad_device' END, CASE WHEN "
    "CAST(s.started_at AS DATE) NOT BETWEEN DATE '2019-01-01' AND DATE '2030-12-31' THEN "
    "'outside_calendar' END], lambda x: x IS NOT NULL))) AS reasons FROM reading_sessions s) "
    "SELECT session_id, reasons FROM r WHERE len(reasons) > 0")


# --------------------------------------------------- stored warehouse jobs

def _count(label: str, source: str) -> str:
    return f"SELECT '{label}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {source}"


LOAD_CURSORS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(max({s.cursor}) AS TIMESTAMP) AS cursor "
    f"FROM {n} WHERE {s.cursor} > {_since(s)}" for n, s in schemas.FEEDS.items())
CREATE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{f.name}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"'{f.dataType.simpleString()}' AS data_type"
    for n, s in schemas.FEEDS.items() for i, f in enumerate(s.schema.fields, start=1))
LOAD_SEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({sc.fields[0].name} AS VARCHAR) AS key_value FROM {n}"
    for n, sc in schemas.LOOKUPS.items())
REFRESH_DAILY_SQL = ALL_LOADS + " " + " UNION ALL ".join(
    [_count(n, f"loaded_{n}") for n in ("authors", "books", "users", "subscriptions")]
    + [_count(n, n) for n in schemas.LOOKUPS]
    + [_count("dim_authors", "loaded_authors"), _count("dim_books", "loaded_books"),
       _count("dim_users", "loaded_users"),
       "SELECT 'dim_date' AS table_name, CAST(4383 AS BIGINT) AS row_count"])
_HOURLY_COUNTS = " UNION ALL ".join(
    [_count("payments", "loaded_payments"), _count("reading_sessions", "loaded_reading_sessions"),
     _count("reviews", "loaded_reviews"), _count("fct_reading_sessions", "fct_reading_sessions"),
     _count("fct_reviews", "fct_reviews"), _count("fct_transactions", "fct_transactions"),
     _count("daily_book_stats", "(SELECT DISTINCT book_sk, CAST(started_at AS DATE) "
                                "FROM fct_reading_sessions)"),
     _count("daily_user_stats", "(SELECT DISTINCT user_sk, CAST(started_at AS DATE) "
                                "FROM fct_reading_sessions)"),
     _count("book_performance", "dim_books"), _count("user_stats", "dim_users")])
REFRESH_HOURLY_SQL = f"{WAREHOUSE} {_HOURLY_COUNTS}"
OVERLAPPING_SESSIONS_SQL = (
    f"{_S}, v AS (SELECT * FROM loaded_reading_sessions WHERE user_id IS NOT NULL AND "
    "started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > started_at) "
    "SELECT a.user_id, a.session_id AS session_a, b.session_id AS session_b, "
    "CAST(floor((epoch_us(least(a.ended_at, b.ended_at)) - epoch_us(greatest(a.started_at, "
    "b.started_at))) / 1000000) AS BIGINT) AS overlap_seconds FROM v a JOIN v b ON "
    "a.user_id = b.user_id AND a.session_id < b.session_id AND a.started_at < b.ended_at "
    "AND b.started_at < a.ended_at")
BOOK_PAIR_CO_READERS_SQL = (
    f"{_S}, rb AS (SELECT DISTINCT user_id, book_id FROM loaded_reading_sessions WHERE "
    "user_id IS NOT NULL AND book_id IS NOT NULL), r AS (SELECT book_id, count(*) AS n FROM "
    "rb GROUP BY 1), p AS (SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS "
    "shared_readers FROM rb a JOIN rb b ON a.user_id = b.user_id AND a.book_id < b.book_id "
    "GROUP BY 1, 2 HAVING count(*) >= 2) SELECT p.book_a, p.book_b, p.shared_readers, "
    "p.shared_readers / (ra.n + rb2.n - p.shared_readers) AS jaccard FROM p JOIN r ra ON "
    "p.book_a = ra.book_id JOIN r rb2 ON p.book_b = rb2.book_id")

PLAN_BOOK_ALLOWANCE_SQL = _with("reading_sessions", "subscriptions") + """,
held AS (
    SELECT s.user_id, s.book_id, date_trunc('month', s.started_at)::DATE AS month, p.plan_type,
           row_number() OVER (PARTITION BY s.session_id
                              ORDER BY p.started_at DESC, p.subscription_id DESC) AS rn
    FROM loaded_reading_sessions s JOIN loaded_subscriptions p
      ON s.user_id = p.user_id AND p.started_at <= s.started_at
         AND (p.ended_at IS NULL OR p.ended_at > s.started_at)
    WHERE s.book_id IS NOT NULL),
books AS (
    SELECT user_id, month, plan_type, count(DISTINCT book_id) AS books_read
    FROM held WHERE rn = 1 GROUP BY ALL)
SELECT b.user_id, b.month, b.plan_type, b.books_read, t.max_books_per_month AS max_books,
       CASE WHEN t.max_books_per_month = -1 THEN 0
            WHEN t.max_books_per_month IS NOT NULL
            THEN greatest(b.books_read - t.max_books_per_month, 0) END AS books_over
FROM books b LEFT JOIN subscription_types t ON b.plan_type = t.plan_type"""

UNPAID_SUBSCRIPTION_GAPS_SQL = _with("subscriptions", "payments") + """,
days AS (
    SELECT subscription_id, user_id, unnest(generate_series(started_at::DATE,
        least(coalesce(ended_at::DATE - 1, DATE '2025-01-31'), DATE '2025-01-31'),
        INTERVAL 1 DAY))::DATE AS day
    FROM loaded_subscriptions WHERE plan_type IN ('basic', 'premium') AND started_at IS NOT NULL),
unpaid AS (
    SELECT d.*, day - row_number() OVER (PARTITION BY subscription_id ORDER BY day)::INT AS run
    FROM days d WHERE NOT EXISTS (
        SELECT 1 FROM loaded_payments p WHERE p.subscription_id = d.subscription_id
        AND p.status = 'success' AND d.day BETWEEN p.billing_period_start AND p.billing_period_end)),
gaps AS (
    SELECT subscription_id, user_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days
    FROM unpaid GROUP BY subscription_id, user_id, run)
SELECT g.*, (SELECT count(*) FROM loaded_payments p WHERE p.subscription_id = g.subscription_id
             AND p.status = 'failed' AND p.billing_period_start <= p.billing_period_end
             AND p.billing_period_start <= g.gap_end AND p.billing_period_end >= g.gap_start
            ) AS failed_payments
FROM gaps g"""

AUTHOR_REVENUE_SHARES_SQL = _with("payments", "reading_sessions", "books") + """,
paid AS (SELECT * FROM loaded_payments WHERE status = 'success' AND amount IS NOT NULL),
read AS (
    SELECT p.payment_id, b.author_id, s.pages_read,
           sum(s.pages_read) OVER (PARTITION BY p.payment_id) AS all_pages
    FROM paid p JOIN loaded_reading_sessions s ON p.user_id = s.user_id AND s.pages_read > 0
         AND s.started_at::DATE BETWEEN p.billing_period_start AND p.billing_period_end
    LEFT JOIN loaded_books b ON s.book_id = b.book_id)
SELECT date_trunc('month', p.billing_period_start)::DATE AS month, r.author_id, p.currency,
       sum(coalesce(p.amount * r.pages_read / r.all_pages, p.amount)) AS revenue,
       count(DISTINCT p.payment_id) AS payments
FROM paid p LEFT JOIN read r ON p.payment_id = r.payment_id GROUP BY 1, 2, 3"""

_USER_STATE = [c for c in schemas.FEEDS["users"].columns if c not in ("user_id", "last_change_at")]
_STATE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _USER_STATE)
DIM_USERS_HISTORY_SQL = f"""
WITH dated AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, last_change_at
                                                ORDER BY {_STATE_ORDER}) AS rn
                   FROM users WHERE last_change_at > DATE '2000-01-01') WHERE rn = 1),
compared AS (
    SELECT *, row({", ".join(_USER_STATE)}) AS state, lag(state) OVER w AS before,
           row_number() OVER w AS version
    FROM dated WINDOW w AS (PARTITION BY user_id ORDER BY last_change_at)),
changed AS (
    SELECT *, lead(last_change_at) OVER (PARTITION BY user_id ORDER BY last_change_at) AS valid_to
    FROM compared WHERE version = 1 OR state IS DISTINCT FROM before)
SELECT md5(user_id) AS user_sk, user_id, {", ".join(_USER_STATE)}, last_change_at AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM changed"""

ERASE_DELETED_USERS_SQL = _with("users", "subscriptions", "payments", "reading_sessions", "reviews") + """,
erased AS (SELECT user_id FROM loaded_users WHERE deleted_at IS NOT NULL),
owners AS (
    SELECT 'users' AS table_name, user_id FROM loaded_users
    UNION ALL SELECT 'subscriptions', user_id FROM loaded_subscriptions
    UNION ALL SELECT 'payments', user_id FROM loaded_payments
    UNION ALL SELECT 'reading_sessions', user_id FROM loaded_reading_sessions
    UNION ALL SELECT 'reviews', user_id FROM loaded_reviews)
SELECT table_name, count(e.user_id) AS rows_removed, count(*) - count(e.user_id) AS rows_left
FROM owners o LEFT JOIN erased e ON o.user_id = e.user_id GROUP BY table_name"""

DEFERRED_REVENUE_SQL = _with("payments") + """, paid AS (
    SELECT currency, CAST(round(amount * 100) AS BIGINT) AS cents, billing_period_start AS f, billing_period_end AS l
    FROM loaded_payments WHERE status = 'success' AND amount IS NOT NULL),
dated AS (SELECT *, l - f + 1 AS days FROM paid WHERE f <= l),
daily AS (SELECT *, unnest(range(1, days + 1)) AS k FROM dated),
months AS (
    SELECT CAST(date_trunc('month', f + CAST(k - 1 AS INTEGER)) AS DATE) AS month, currency,
           sum(CASE WHEN k = 1 THEN cents ELSE 0 END) AS billed,
           sum(cents * k // days - cents * (k - 1) // days) AS earned
    FROM daily GROUP BY ALL)
SELECT month, currency, CAST(billed / 100 AS DOUBLE) AS billed, CAST(earned / 100 AS DOUBLE) AS earned,
       CAST(sum(billed - earned) OVER (PARTITION BY currency ORDER BY month) / 100 AS DOUBLE) AS deferred
FROM months
UNION ALL
SELECT NULL, currency, CAST(sum(cents) / 100 AS DOUBLE), NULL, NULL
FROM paid WHERE (f <= l) IS NOT TRUE GROUP BY currency"""

PEAK_CONCURRENT_READERS_SQL = _with("reading_sessions") + """, v AS (
    SELECT user_id, started_at AS s, ended_at AS e FROM loaded_reading_sessions
    WHERE user_id IS NOT NULL AND ended_at > started_at),
instants AS (
    SELECT s AS t FROM v UNION
    SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM v),
reading AS (SELECT t, count(DISTINCT user_id) AS n FROM instants JOIN v ON s <= t AND t < e GROUP BY t)
SELECT CAST(t AS DATE) AS day, n AS peak_readers, t AS peak_start FROM reading
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1"""

GENRE_PREFERENCE_UPTAKE_SQL = _with("users", "reading_sessions", "books") + r""", chose AS (
    SELECT DISTINCT user_id, regexp_replace(part, '^\s+|\s+$', '', 'g') AS genre_id
    FROM (SELECT user_id, unnest(string_split(preferred_genres, '|')) AS part FROM loaded_users)),
read AS (
    SELECT s.user_id, b.genre_id, count(*) AS n FROM loaded_reading_sessions s
    JOIN loaded_users u ON u.user_id = s.user_id JOIN loaded_books b ON b.book_id = s.book_id GROUP BY ALL)
SELECT g.genre_id, g.genre_name,
    (SELECT count(*) FROM chose c WHERE c.genre_id = g.genre_id) AS choosers,
    (SELECT count(*) FROM read r WHERE r.genre_id = g.genre_id) AS readers,
    (SELECT count(*) FROM read r JOIN chose c USING (user_id, genre_id) WHERE r.genre_id = g.genre_id) AS choosers_reading,
    (SELECT coalesce(sum(n), 0) FROM read r WHERE r.genre_id = g.genre_id) AS sessions,
    (SELECT coalesce(sum(n), 0) FROM read r JOIN chose c USING (user_id, genre_id) WHERE r.genre_id = g.genre_id)
        AS chooser_sessions
FROM genres g"""

ORACLE_SQL: dict[str, str] = {
    "deferred_revenue": DEFERRED_REVENUE_SQL,
    "peak_concurrent_readers": PEAK_CONCURRENT_READERS_SQL,
    "genre_preference_uptake": GENRE_PREFERENCE_UPTAKE_SQL,
    "erase_deleted_users": ERASE_DELETED_USERS_SQL,
    "plan_book_allowance": PLAN_BOOK_ALLOWANCE_SQL,
    "unpaid_subscription_gaps": UNPAID_SUBSCRIPTION_GAPS_SQL,
    "author_revenue_shares": AUTHOR_REVENUE_SHARES_SQL,
    "dim_users_history": DIM_USERS_HISTORY_SQL,
    **LOAD_SQL,
    "conform_books": CONFORM_BOOKS_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
    "seed_surrogate_keys": SEED_SURROGATE_KEYS_SQL,
    "dim_users": DIM_USERS_SQL,
    "dim_authors": DIM_AUTHORS_SQL,
    "dim_books": DIM_BOOKS_SQL,
    "dim_date": DIM_DATE_SQL,
    "fct_reading_sessions": FCT_READING_SESSIONS_SQL,
    "fct_reviews": FCT_REVIEWS_SQL,
    "fct_transactions": FCT_TRANSACTIONS_SQL,
    "daily_book_stats": DAILY_BOOK_STATS_SQL,
    "daily_user_stats": DAILY_USER_STATS_SQL,
    "report_row_counts": REPORT_ROW_COUNTS_SQL,
    "report_monthly_revenue": REPORT_MONTHLY_REVENUE_SQL,
    "monthly_active_readers": MONTHLY_ACTIVE_READERS_SQL,
    "daily_active_readers": DAILY_ACTIVE_READERS_SQL,
    "signup_cohort_retention": SIGNUP_COHORT_RETENTION_SQL,
    "subscription_churn_by_month": SUBSCRIPTION_CHURN_BY_MONTH_SQL,
    "active_subscriptions_as_of": ACTIVE_SUBSCRIPTIONS_AS_OF_SQL,
    "monthly_recurring_revenue": MONTHLY_RECURRING_REVENUE_SQL,
    "payment_failure_rates": PAYMENT_FAILURE_RATES_SQL,
    "refund_rates_by_plan": REFUND_RATES_BY_PLAN_SQL,
    "genre_monthly_share": GENRE_MONTHLY_SHARE_SQL,
    "language_engagement": LANGUAGE_ENGAGEMENT_SQL,
    "reading_sessions_by_genre_and_country": READING_SESSIONS_BY_GENRE_AND_COUNTRY_SQL,
    "subscription_lifecycle": SUBSCRIPTION_LIFECYCLE_SQL,
    "device_usage_by_day": DEVICE_USAGE_BY_DAY_SQL,
    "book_completion_funnel": BOOK_COMPLETION_FUNNEL_SQL,
    "reading_streaks": READING_STREAKS_SQL,
    "time_to_first_read": TIME_TO_FIRST_READ_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "revenue_by_country_currency": REVENUE_BY_COUNTRY_CURRENCY_SQL,
    "plan_transitions": PLAN_TRANSITIONS_SQL,
    "new_book_first_week": NEW_BOOK_FIRST_WEEK_SQL,
    "session_minutes": SESSION_MINUTES_SQL,
    "reviews_without_reading": REVIEWS_WITHOUT_READING_SQL,
    "paid_subscriptions_without_payment": PAID_SUBSCRIPTIONS_WITHOUT_PAYMENT_SQL,
    "read_changed_rows": READ_CHANGED_ROWS_SQL,
    "sessions_after_high_water": SESSIONS_AFTER_HIGH_WATER_SQL,
    "dq_unique_report": DQ_UNIQUE_REPORT_SQL,
    "dq_not_null_report": DQ_NOT_NULL_REPORT_SQL,
    "dq_accepted_values_report": DQ_ACCEPTED_VALUES_REPORT_SQL,
    "dq_relationships_report": DQ_RELATIONSHIPS_REPORT_SQL,
    "orphan_fact_keys": ORPHAN_FACT_KEYS_SQL,
    "validate_sessions": VALIDATE_SESSIONS_SQL,
    "load_cursors": LOAD_CURSORS_SQL,
    "create_raw_tables": CREATE_RAW_TABLES_SQL,
    "load_seeds": LOAD_SEEDS_SQL,
    "refresh_daily": REFRESH_DAILY_SQL,
    "refresh_hourly": REFRESH_HOURLY_SQL,
    "overlapping_sessions": OVERLAPPING_SESSIONS_SQL,
    "book_pair_co_readers": BOOK_PAIR_CO_READERS_SQL,
}
