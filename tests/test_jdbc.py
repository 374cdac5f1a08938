"""Changed-row extraction over JDBC, against Spark's bundled embedded Derby
(an in-memory database inside the test's own JVM; no server)."""

import datetime as dt

from lectern import schemas
from lectern.sources import jdbc


def test_changed_rows_are_filtered_in_the_database(spark):
    url = "jdbc:derby:memory:lectern_users;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    # made-up users: one changed before the cursor, one after, one with no cursor
    rows = [("u1", "a@x.org", dt.date(2024, 6, 1)), ("u2", "b@x.org", dt.date(2024, 7, 2)),
            ("u3", None, None)]
    df = spark.createDataFrame(rows, "user_id string, email string, last_change_at date")
    df.write.format("jdbc").option("url", url).option("dbtable", "users") \
        .options(**props).mode("overwrite").save()
    schema = schemas.ddl("user_id string, email string, last_change_at date")
    got = jdbc.read_changed_rows(spark, url, "users", "last_change_at", "2024-06-30",
                                 schema=schema, properties=props)
    assert [r.user_id for r in got.collect()] == ["u2"]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GREATERTHAN(LAST_CHANGE_AT,2024-06-30)" in plan.upper().replace(" ", "")
