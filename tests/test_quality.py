from lectern import entrypoints as E
from lectern import schemas
from lectern.operators import quality as q
from lectern.plans import checks
from tests.conftest import sf_dir


def test_checks_catch_injected_faults(spark):
    # made-up rows with a repeated id, a null id, a bad code and an orphan
    users = spark.createDataFrame([("u1", "mobile"), ("u1", "Mobile"), (None, "tablet"),
                                   ("u3", None), ("u4", " desktop")], "user_id string, device_type string")
    sessions = spark.createDataFrame([("s1", "u1"), ("s2", "u9"), ("s3", None), ("s4", "u9")],
                                     "session_id string, user_id string")
    assert [tuple(r) for r in q.duplicates(users, "user_id").collect()] == [("u1", 2)]
    nn = {r.column_name: (r.null_rows, r.total_rows) for r in q.null_counts(users).collect()}
    assert nn == {"user_id": (1, 5), "device_type": (1, 5)}
    bad = {r.bad_value: r.bad_rows for r in
           q.not_accepted(users, "device_type", checks.DEVICE_TYPES + [None]).collect()}
    assert bad == {"Mobile": 1, " desktop": 1}
    orphans = [tuple(r) for r in q.orphans(sessions, "user_id", users, "user_id").collect()]
    assert orphans == [("u9", 2)]


def test_suite_finds_exactly_the_injected_faults(spark):
    # made-up tables that pass every declared check
    clean = {
        "authors": (schemas.FEEDS["authors"].schema, [("A1", "Ann", "FR", 1950, None, None), ("A2", "Bo", "US", 1960, None, None)]),
        "books": (schemas.FEEDS["books"].schema, [(f"B{i}", "A1", "t", "GEN01", "en", None, 9, None, True) for i in range(3)]),
        "genres": (schemas.LOOKUPS["genres"], [("GEN01", "Crime", "x"), ("GEN02", "Poetry", "y")])}

    def failing(tables):
        out = checks.suite({n: spark.createDataFrame(rows, schema) for n, (schema, rows) in tables.items()}).collect()
        assert len(out) == 20
        return {tuple(r) for r in out if r.failures}

    def with_fault(table, row, place, value):
        schema, rows = clean[table]
        rows = [list(r) for r in rows]
        rows[row][place] = value
        return {**clean, table: (schema, [tuple(r) for r in rows])}

    assert failing(clean) == set()
    assert failing(with_fault("genres", 1, 1, "Crime")) == {("genres", "genre_name", "unique", 2)}
    assert failing(with_fault("genres", 1, 2, None)) == {("genres", "description", "not_null", 1)}
    assert failing(with_fault("authors", 1, 2, "xx")) == {("stg_authors", "nationality", "accepted_values", 1)}
    assert failing(with_fault("books", 2, 1, "A9")) == {
        ("stg_books", "author_id", "relationships:stg_authors.author_id", 1)}


def test_every_check_runs_on_the_whole_warehouse(spark):
    out = E.dq_suite(spark, sf_dir("sf0.001")).collect()
    assert len(out) == len({tuple(r)[:3] for r in out}) == 242
    assert all(r.failures is not None and r.failures >= 0 for r in out)


def test_only_columns_with_repeated_values_are_counted(spark):
    rows = spark.createDataFrame([("GEN01", "Crime"), ("GEN02", "Crime"), (None, None), (None, None)],
                                 "genre_id string, genre_name string")
    assert checks._perhaps_repeated({"genres": rows, "unlisted": rows}) == {("genres", "genre_name")}
