"""Properties: range-stitched windows equal a global window, results do not
depend on partitioning, and the history evolves its schema additively."""

import datetime as dt
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import quality as Q
from hirelens.operators.incremental import align_columns
from hirelens.plans import analytics as A
from hirelens.plans import history as H
from hirelens.plans.staging import stage_postings
from hirelens.sources.tables import read_table


def test_range_stitched_neighbours_equal_global_window(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        lo = rng.choice([None] + list(range(60)))
        hi = None if rng.random() < 0.05 else (lo or 0) + rng.randint(-2, 5)
        rows.append((i, lo, hi))
    df = spark.createDataFrame(rows, "id int, lo int, hi int")
    order = [F.col("lo").asc(), F.col("hi").asc_nulls_last(), F.col("id").asc()]
    for ranges in (1, 7, 64):
        got = {r.id: r.next_lo for r in Q.with_neighbor(df, order, ["lo"], "next", ranges=ranges).collect()}
        want = {r.id: r.n for r in df.select("id", F.lead("lo").over(Window.orderBy(*order)).alias("n")).collect()}
        assert got == want
        got = {r.id: r.previous_lo for r in Q.with_neighbor(df, order, ["lo"], "previous", ranges=ranges).collect()}
        want = {r.id: r.p for r in df.select("id", F.lag("lo").over(Window.orderBy(*order)).alias("p")).collect()}
        assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, A.run_skill_demand(spark, data_dir).collect())),
                            sorted(map(str, A.run_posting_duration_by_role(spark, data_dir).collect())),
                            sorted(map(str, H.run_merge_upsert(spark, data_dir).collect()))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_align_columns_is_additive(spark):
    target = spark.createDataFrame([(1, "a")], "Id int, name string")
    updates = spark.createDataFrame([(2.0, "b", True)], "id double, NAME string, flag boolean")
    out = align_columns(target, updates)
    assert out.columns == ["Id", "name", "flag"]
    assert dict(out.dtypes) == {"Id": "int", "name": "string", "flag": "boolean"}
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a", None), (2, "b", True)]


def test_history_first_run_and_new_column(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_table(spark, data_dir, "raw_jobs")
    path = str(tmp_path / "hist")
    first = H.build_posting_history(spark, raw, path)          # no table yet: first run
    assert first.count() == H.new_history_rows(stage_postings(raw), None).count()
    # A later load brings a column the table lacks: it is added, old rows hold NULL.
    late = H.read_history(spark, path).drop(H.PARTITION_COL).limit(3) \
        .withColumn("scraped_at", F.lit(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))) \
        .withColumn("job_benefits", F.lit("dental"))
    H.merge_into_history(spark, path, late, str(tmp_path / "staging"))
    table = H.read_history(spark, path)
    assert "job_benefits" in table.columns
    assert table.where(F.col("job_benefits").isNotNull()).count() == 3
    assert table.count() == first.count() + 3


def test_grouped_stitched_neighbours_equal_group_window(spark):
    rng = random.Random(9)
    # One group holds most rows, as a hot key would.
    rows = [(i, rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g string, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    for ranges in (1, 5, 40):
        for direction, fn in (("next", F.lead), ("previous", F.lag)):
            got = {r.id: r[f"{direction}_v"] for r in
                   Q.with_neighbor(df, order, ["v"], direction, partition_by="g", ranges=ranges).collect()}
            want = {r.id: r.x for r in df.select("id", fn("v").over(
                Window.partitionBy("g").orderBy(*order)).alias("x")).collect()}
            assert got == want, (ranges, direction)


def test_backfill_in_place_equals_copy(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, data_dir, "raw_jobs")
    from hirelens.sources.tables import table_path
    copied = H.backfill_history_daily(spark, raw, table_path(data_dir, "job_history"),
                                      str(tmp_path / "copy"))
    in_place = str(tmp_path / "in_place")
    H.write_history(read_table(spark, data_dir, "job_history"), in_place)
    result = H.backfill_history_daily(spark, raw, in_place)
    cols = copied.columns
    assert sorted(map(str, result.select(cols).collect())) == sorted(map(str, copied.collect()))
