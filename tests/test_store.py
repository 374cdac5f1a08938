import os

from lectern import entrypoints as E
from lectern.plans.loads import Sources
from lectern.sources.store import TableStore
from tests.conftest import sf_dir


def test_versions_segments_and_cursors(spark, tmp_root):
    store = TableStore(spark, f"{tmp_root}/wh")
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    assert not store.exists("t")
    store.write("t", df)
    store.append("t", spark.createDataFrame([(2, "b")], "id int, v string"))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    store.write("t", spark.createDataFrame([(3, "c")], "id int, v string"))
    assert [r.id for r in store.read("t").collect()] == [3]
    # a version folder without its commit marker is ignored
    os.makedirs(f"{tmp_root}/wh/t/v99999999")
    assert [r.id for r in store.read("t").collect()] == [3]
    assert store.read_cursor("t") is None
    store.save_cursor("t", "2024-01-01")
    store.save_cursor("t", "2024-02-01T10:00:00")
    assert store.read_cursor("t") == "2024-02-01T10:00:00"
    assert store.create_if_absent("t", df.schema) is False
    assert store.create_if_absent("u", df.schema) is True and store.read("u").count() == 0


def test_reading_a_known_version_starts_no_job(spark, tmp_root):
    store, sc = TableStore(spark, f"{tmp_root}/wh"), spark.sparkContext
    store.write("t", spark.createDataFrame([(1,)], "id int"))
    store.append("t", spark.createDataFrame([(2,)], "id int"))
    sc.setJobGroup("only-reading", "")
    tables = [store.read("t"), TableStore(spark, f"{tmp_root}/wh").read("t")]
    jobs = len(sc.statusTracker().getJobIdsForGroup("only-reading"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == 2                                # the second store looks into both versions
    assert all(sorted(r.id for r in t.collect()) == [1, 2] for t in tables)


def test_views_follow_their_table(spark, tmp_root):
    store = TableStore(spark, f"{tmp_root}/wh")
    store.write("t", spark.createDataFrame([(1,)], "id int"))
    for _ in range(2):                              # publishing again replaces the view
        store.publish_view("t", "seen", lambda df: df.selectExpr("id * 10 AS ten"))
    store.append("t", spark.createDataFrame([(2,)], "id int"))
    assert sorted(r.ten for r in spark.table("seen").collect()) == [10, 20]


def test_staging_views_hold_whole_tables(spark):
    d = sf_dir("sf0.001")
    rows = {r.view_name: r for r in E.publish_staging_views(spark, d).collect()}
    src = Sources(spark, d)
    assert len(rows) == 11 and rows["stg_genres"].row_count == 10
    r = rows["stg_users"]
    assert (r.key_column, r.column_count) == ("user_sk", 12)
    assert r.row_count == r.distinct_keys == src.users.count() == spark.table("stg_users").count()


def test_sorted_tables_have_no_folder_for_each_value(spark, tmp_root):
    store = TableStore(spark, f"{tmp_root}/wh")
    df = spark.range(400).selectExpr("id", "date_add(date'2024-01-01', cast(id * 7 % 400 as int)) day")
    path = store.write("t", df.repartition(2), sorted_by=["day"])
    store.append("t", df, sorted_by=["day"])
    assert store.read("t").where("day = '2024-03-01'").count() == 2
    assert len(spark.read.parquet(path).inputFiles()) <= 2


def test_tables_of_hexadecimal_keys_take_half_their_text(spark, tmp_root):
    store = TableStore(spark, f"{tmp_root}/wh")
    path = store.write("t", spark.range(20_000).selectExpr("md5(cast(id as string)) k").coalesce(1))
    size = sum(os.path.getsize(f"{path}/{n}") for n in os.listdir(path) if n.endswith(".parquet"))
    assert size < 0.65 * 32 * 20_000
