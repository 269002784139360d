"""Skill matching semantics, quality checks with passing and failing cases,
approximate counts and plan shape."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hirelens.operators import quality as Q
from hirelens.operators.matching import apply_exclusions, match_taxonomy
from hirelens.plans import analytics as A

# A small made-up taxonomy and made-up description snippets for the tests.
TAXONOMY = [("Language", "Python", "python", "standard"), ("Language", "SQL", "sql", "standard"),
            ("Database", "SQL Server", "sql server", "standard"), ("Database", "MySQL", "mysql", "standard"),
            ("Language", "Go", "golang", "standard"), ("Language", "R", "R", "contextual"),
            ("Language", "Go", "Go", "contextual"), ("Language", "Node", "node.js", "standard"),
            ("Other", "Ignored", "python", "Standard"), ("Other", "Nothing", None, "standard")]
TAX_SCHEMA = "skill_category string, skill_name string, match_text string, match_type string"


def _docs(spark, texts):
    return spark.createDataFrame([(f"p{i}", t) for i, t in enumerate(texts)],
                                 "job_posting_sk string, job_description string")


def _pairs(df):
    return sorted(((r.job_posting_sk, r.skill_name) for r in df.collect()),
                  key=lambda p: (p[0], p[1] is None, p[1] or ""))


def test_overlapping_and_case_rules(spark):
    docs = _docs(spark, ["Python and SQL Server", "MySQL only", "R&D team", "r and d",
                         "Go-To-Market\nand NODE.JS", "caféR", None, "nodexjs"])
    tax = spark.createDataFrame(TAXONOMY, TAX_SCHEMA)
    got = _pairs(match_taxonomy(docs, tax))
    assert ("p0", "Python") in got and ("p0", "SQL") in got and ("p0", "SQL Server") in got
    assert ("p1", "MySQL") in got and ("p1", "SQL") not in got
    assert ("p2", "R") in got and ("p3", "R") not in got
    assert ("p4", "Go") in got and ("p4", "Node") in got
    assert ("p5", "R") in got          # accented letters are not word characters
    assert ("p7", "Node") in got       # '.' is a regex wildcard
    assert not any(s in ("Ignored", "Nothing") for _, s in got)


def test_exclusions_search_and_full(spark):
    docs = _docs(spark, ["Go-To-Market plan in Go", "Go-To-Market", "golang but Go live soon"])
    tax = spark.createDataFrame(TAXONOMY, TAX_SCHEMA)
    exc = spark.createDataFrame([("Go", "Go-(to|To)-(market|Market)"), ("Go", "Go (live|Live)"),
                                 ("SQL", " "), ("Go", None)], "skill_name string, exclusion_regex string")
    search = _pairs(apply_exclusions(docs, tax, exc))
    assert not any(s == "Go" for _, s in search)   # a veto removes every synonym's match
    full = _pairs(apply_exclusions(docs, tax, exc, mode="full"))
    assert ("p0", "Go") in full and ("p1", "Go") not in full and ("p2", "Go") in full


def test_no_nested_loop_or_python_in_matching_plan(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = A.run_skill_demand_by_role(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_exclusive_ranges(spark):
    t = lambda h: dt.datetime(2026, 1, 1, h)
    df = spark.createDataFrame([(1, t(1), t(2)), (2, t(2), t(3)), (3, t(3), t(3)), (4, t(5), None),
                                (5, t(4), t(6))], "id int, lo timestamp, hi timestamp")
    bad = {r.id for r in Q.check_exclusive_ranges(df, "lo", "hi", tiebreak=["id"]).collect()}
    assert bad == {3, 4, 5}
    zero_ok = {r.id for r in Q.check_exclusive_ranges(df, "lo", "hi", zero_length=True,
                                                      tiebreak=["id"]).collect()}
    assert zero_ok == {4, 5}
    grouped = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("b", 1, 5), ("b", 4, 6)], "g string, lo int, hi int")
    assert [r.g for r in Q.check_exclusive_ranges(grouped, "lo", "hi", partition_by="g").collect()] == ["b"]


def test_sequential_values_and_timestamps(spark):
    df = spark.createDataFrame([(v,) for v in [2, 4, 6, 6, 10]], "v int")
    assert sorted(r.v for r in Q.check_sequential(df, "v", 2).collect()) == [6, 10]
    ts = spark.createDataFrame([(dt.datetime(2026, 1, 1, h),) for h in (0, 1, 2, 4)], "t timestamp")
    assert len(Q.check_sequential(ts, "t", 1, datepart="hour").collect()) == 1
    many = spark.range(1, 2001).withColumnRenamed("id", "v")
    assert Q.check_sequential(many, "v", 1).count() == 0


def test_not_null_proportion_bounds_inclusive(spark):
    rows = [("a", 1)] * 5 + [("a", None)] * 5 + [("b", 1)] * 9 + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    assert Q.check_not_null_proportion(df, "v", 0.5, 0.9, by="g").count() == 0
    assert {r.g for r in Q.check_not_null_proportion(df, "v", 0.6, 1.0, by="g").collect()} == {"a"}


def test_equality_with_precision(spark):
    a = spark.createDataFrame([(1, 1.00001234)], "id int, x double")
    b = spark.createDataFrame([(1, 1.00001299)], "id int, x double")
    assert Q.check_equality(a, b, precision=4).count() == 0
    assert Q.check_equality(a, b, precision=8).count() == 2


def test_row_count_comparisons(spark):
    a = spark.createDataFrame([("x",), ("x",), (None,)], "g string")
    b = spark.createDataFrame([("x",), ("y",), (None,)], "g string")
    diff = {r.g: r.difference for r in Q.check_equal_rowcount(a, b, "g").collect()}
    assert diff == {"x": 1, "y": 1}
    fewer = {r.g: r.excess for r in Q.check_fewer_rows_than(a, b, "g").collect()}
    assert fewer == {"x": 1, None: 1}


def test_approximate_counts_within_error(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r.job_role: r.total_postings for r in A.run_postings_by_role(spark, data_dir).collect()}
    approx = {r.job_role: r.approx_postings for r in A.run_approx_postings_by_role(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    reach = {r.skill_name: r.approx_postings for r in A.run_approx_skill_reach(spark, data_dir).collect()}
    demand = A.run_skill_demand(spark, data_dir)
    from hirelens.plans.star import dim_skills, posting_skills, skill_bridge
    from hirelens.sources.tables import read_table
    h = read_table(spark, data_dir, "job_history")
    tax, exc = read_table(spark, data_dir, "skill_lookup"), read_table(spark, data_dir, "skill_exclusions")
    truth = {r.skill_name: r["count"] for r in posting_skills(skill_bridge(h, tax, exc), dim_skills(tax))
             .groupBy("skill_name").count().collect()}
    assert set(reach) == set(truth)
    assert all(abs(reach[k] - truth[k]) <= 0.05 * truth[k] for k in truth)
    assert demand.count() > 0


def test_taxonomies_of_any_size_match_alike(spark):
    # Made-up taxonomies: the same real patterns among ever more that match nothing,
    # with a missing skill name whose exclusion of the same kind vetoes nothing.
    docs = _docs(spark, ["Go-To-Market\nand NODE.JS", "caféR", "nodexjs", "sql server with python", "rare word"])
    exc = spark.createDataFrame([("Go", "Go-To"), (None, "rare")], "skill_name string, exclusion_regex string")
    expected = None
    for size in (3, 64, 300, 1500):
        more = [("Other", f"Skill {i}", f"nothing{i}", "standard") for i in range(size)]
        tax = spark.createDataFrame([*TAXONOMY, ("Other", None, "rare", "standard"), *more], TAX_SCHEMA)
        got = _pairs(apply_exclusions(docs, tax, exc))
        expected = expected or got
        assert got == expected and ("p4", None) in got and ("p3", "SQL Server") in got and ("p0", "Go") not in got


def test_full_exclusion_spans_lines(spark):
    docs = _docs(spark, ["go and\nmore", "more go"])
    tax = spark.createDataFrame([("Language", "Go", "go", "standard")], TAX_SCHEMA)
    exc = spark.createDataFrame([("Go", "go.*")], "skill_name string, exclusion_regex string")
    assert _pairs(apply_exclusions(docs, tax, exc, mode="full")) == [("p1", "Go")]


def test_ordered_checks_on_many_rows_with_other_columns(spark):
    ids = spark.range(400_000).withColumn("note", F.concat(F.lit("row "), F.col("id"))).withColumn("half", F.col("id") % 2)
    assert Q.check_sequential(ids.drop("half"), "id").count() == 0
    assert Q.check_sequential(ids, "id", interval=2, by="half").count() == 0
    ranges = ids.select("note", F.col("id").alias("lo"), (F.col("id") + 1).alias("hi"))
    assert Q.check_exclusive_ranges(ranges, "lo", "hi", gaps="not_allowed").count() == 0


def test_equality_ignores_case_and_excluded_columns(spark):
    a = spark.createDataFrame([(1, "x", 5), (1, "x", 5)], "Id int, name string, load int")
    b = spark.createDataFrame([(1, "x")], "id int, NAME string")
    assert Q.check_equality(a, b, exclude_columns=["load"]).count() == 0


def _plan(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_dedup_keeps_one_row_per_key_before_the_shuffle(spark):
    from hirelens.plans import staging
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = staging.run_deduplicate_snapshots(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning(job_uid")[1]
    assert "WindowGroupLimit" in below_exchange


def test_checks_push_filters_and_prune_columns(spark):
    from hirelens.plans import checks
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(checks.run_check_not_null(spark, data_dir))
    assert "PushedFilters: [IsNull(employer_name)]" in plan
    read = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "job_description" not in read and "employer_name" in read


def test_fact_joins_only_for_lifecycle(spark):
    from hirelens.plans import star
    from hirelens.sources.tables import read_table
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = _plan(star.snapshot_fact(read_table(spark, data_dir, "job_history")))
    joins = sum(plan.count(op) for op in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin",
                                           "BroadcastNestedLoopJoin", "CartesianProduct"))
    assert joins == 1


def test_quality_report_thresholds_and_filters(spark):
    from hirelens.plans.checks import quality_report
    df = spark.createDataFrame([(1, None, "a"), (2, None, "b"), (3, 5, "a")], "id int, v int, g string")
    report = {r.check_name: r for r in quality_report(
        {"nulls": Q.check_not_null(df, "v"), "nulls_in_a": Q.check_not_null(df, "v")},
        warn_if={"nulls": "> 1"}, error_if={"nulls": "> 5"},
        fused=[(df, {"fused_nulls": lambda: F.col("v").isNull()})],
        where={"nulls_in_a": "g = 'a'", "fused_nulls": "g = 'b'"}).collect()}
    assert (report["nulls"].failures, report["nulls"].should_warn, report["nulls"].should_error) == (2, True, False)
    assert report["nulls_in_a"].failures == 1 and report["fused_nulls"].failures == 1
    assert report["nulls_in_a"].should_error is True


def test_alternation_and_folding(spark):
    # Made-up patterns and texts: an alternation whose second branch lacks the
    # leading word, and a Kelvin sign that lower-cases to an ASCII 'k'.
    tax = spark.createDataFrame([("DB", "SQL Server", "sql server|mssql", "standard"),
                                 ("Streaming", "Kafka", "kafka", "standard")], TAX_SCHEMA)
    docs = _docs(spark, ["we run MSSQL", "uses \u212aafka daily", "sql server"])
    assert _pairs(match_taxonomy(docs, tax)) == [("p0", "SQL Server"), ("p1", "Kafka"), ("p2", "SQL Server")]


def test_check_options(spark):
    from hirelens.sources.publish import materialize
    utc = dt.timezone.utc
    df = spark.createDataFrame([("a", dt.datetime(2026, 9, 29, 12, tzinfo=utc)),
                                ("b", dt.datetime(2026, 9, 20, tzinfo=utc)), ("c", None)],
                               "g string, t timestamp")
    as_of = dt.datetime(2026, 10, 1, 6, tzinfo=utc)
    stale = {r.g for r in Q.check_recency(df, "t", "day", 2, as_of, by="g").collect()}
    assert stale == {"b", "c"}
    # Compared as dates, 09-29 is not older than 10-01 minus two days.
    assert Q.check_recency(df.where("g = 'a'"), "t", "day", 2, as_of, ignore_time=True).count() == 0
    assert Q.check_recency(df.where("g = 'a'"), "t", "hour", 36, as_of).count() == 1
    empty = spark.createDataFrame([], "v int")
    assert Q.check_at_least_one(empty, "v").count() == 1
    same = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    assert Q.check_not_constant(same, "v").count() == 1
    view = materialize(df, "recency_input", "view")
    assert view.count() == 3 and spark.table("recency_input").count() == 3


def test_report_survives_checks_that_cannot_run(spark, tmp_path):
    from hirelens.plans.checks import write_report
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    suite = {"good": lambda: df.where("x = 'a'"), "bad_regex": lambda: df.where("x rlike concat(x, '(')"),
             "no_column": lambda: df.where("y = 1")}
    report = {tuple(r) for r in write_report(spark, suite, str(tmp_path / "report")).collect()}
    assert report == {("good", 1, True, True), ("bad_regex", None, True, True), ("no_column", None, True, True)}


def test_star_checks_report_a_skill_in_two_categories(spark):
    from hirelens.plans.star import STAR_TABLES, star_checks
    other = spark.createDataFrame([], "employer_sk string, employer_name string, location_sk string, "
                                  "fct_job_postings_sk string, job_posting_sk string, skill_sk string")
    skills = spark.createDataFrame([("k", "sql", "a"), ("k", "sql", "b")], "skill_sk string, skill_name string, skill_category string")
    checks = star_checks({name: other for name in STAR_TABLES} | {"dim_skills": skills})
    assert checks["dim_skills_key_unique"].count() == checks["dim_skills_name_unique"].count() == 1
