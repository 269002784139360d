"""Small hand-built inputs with known answers for the generic operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hirelens.functions.keys import legacy_surrogate_key, surrogate_key
from hirelens.functions.labels import classify_role, normalize_label
from hirelens.functions.numeric import percent_half_up
from hirelens.operators import reshape as R
from hirelens.operators.windows import deduplicate


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()]
    assert keys == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]
    legacy = df.select(legacy_surrogate_key("x", "y", "z")).collect()[1][0]
    import hashlib
    assert legacy == hashlib.md5(b"a--c").hexdigest()


def test_normalize_label_keeps_tabs_and_folds_sharp_s(spark):
    df = spark.createDataFrame([(None,), ("  straße ",), ("\tAcme",), ("",)], "v string")
    got = [r[0] for r in df.select(normalize_label("v")).collect()]
    assert got == ["UNKNOWN", "STRASSE", "\tACME", ""]


def test_role_rules_first_match_wins(spark):
    titles = ["Senior Analytics Engineer, Data Engineer", "Data & AI Engineer", "Power BI Engineer",
              "Business Intelligence Engineer", None, "Data Analyst", "DATA ENGINEER"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(classify_role("t")).collect()]
    assert got == ["Analytics Engineer", "Data Engineer", "BI Engineer", "BI Engineer", "Other",
                   "Other", "Data Engineer"]


def test_percent_half_up_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (1, 2000003)], "n long, d long")
    got = [r[0] for r in df.select(percent_half_up("n", "d")).collect()]
    assert got == [12.5, 33.33, 66.67, 0.0, None, 0.0]


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(190000,), (200000,), (400000,), (600000,), (610000,)], "x int")
    got = R.bucket_histogram(df, "x", 200000, 600000, 4).orderBy("bucket").collect()
    assert [(r.bucket, r.row_count) for r in got] == [(0, 1), (1, 1), (3, 1), (5, 2)]


def test_distance_of_madrid_and_rome(spark):
    a, b, c, d = 40.4168, -3.7038, 41.9028, 12.4964
    # The spherical law of cosines gives the same arc.
    cosine = math.sin(math.radians(a)) * math.sin(math.radians(c)) + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.cos(math.radians(d - b))
    miles = 3961 * math.acos(cosine)
    df = spark.createDataFrame([(a, b, c, d)], "a double, b double, c double, d double")
    mi, km = df.select(R.geo_distance(df, "a", "b", "c", "d", "mi"),
                       R.geo_distance(df, "a", "b", "c", "d", "km")).first()
    assert abs(mi - miles) < 1e-3 and abs(km - miles * 1.60934) < 1e-3
    with pytest.raises(ValueError):
        R.geo_distance(df, "a", "b", "c", "d", "furlong")


def test_url_rules(spark):
    # Made-up links for the test.
    links = ["example.com/a/b?utm_source=x&ref=y", "https://www.site.org", "android-app://app.id/path?q=1",
             "http://h.com?xref=zz&ref=r2#frag", "host?utm_source=", None]
    df = spark.createDataFrame([(u,) for u in links], "u string")
    got = {r.u: r for r in R.url_breakdown(df, "u", ["utm_source", "ref"]).collect()}
    assert got["example.com/a/b?utm_source=x&ref=y"].host == "example.com"
    assert got["example.com/a/b?utm_source=x&ref=y"].path == "a/b"
    assert got["example.com/a/b?utm_source=x&ref=y"].ref == "y"
    assert got["https://www.site.org"].path == "www.site.org"
    assert got["android-app://app.id/path?q=1"].host == "app.id"
    assert got["http://h.com?xref=zz&ref=r2#frag"].ref == "zz"
    assert got["host?utm_source="].utm_source is None
    assert len(got) == 5


def test_null_safe_measures(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, 2), (6, 0, None)], "a int, b int, c int")
    out = R.null_safe_measures(df, add={"s": ["a", "b", "c"]}, subtract={"d": ["a", "b", "c"]},
                               divide={"q": ("a", "b")}, keep=[]).collect()
    assert [(r.s, r.d, r.q) for r in out] == [(4, -2, None), (2, -2, None), (6, 6, None)]


def test_deduplicate_keeps_highest_version(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1), (None, "d", 1), (None, "e", 3)],
                               "user_id int, event string, version int")
    got = sorted(deduplicate(df, ["user_id"], [F.col("version").desc()]).collect(),
                 key=lambda r: (r.user_id is None, r.user_id))
    assert [r.event for r in got] == ["b", "c", "e"]


def test_pivot_zero_fills_and_quotes(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", "o'clock")], "size string, color string")
    got = {r.size: r for r in R.pivot_values(df, "size", "color", ["red", "blue", "o'clock"]).collect()}
    assert (got["S"]["red"], got["S"]["blue"], got["S"]["o'clock"]) == (1, 1, 0)
    assert (got["M"]["red"], got["M"]["blue"], got["M"]["o'clock"]) == (1, 0, 1)


def test_unpivot_keeps_nulls_and_booleans(spark):
    df = spark.createDataFrame([(1, True, None), (2, None, "x")], "id int, flag boolean, s string")
    got = sorted(R.unpivot_columns(df, keep=["id"]).collect())
    assert [tuple(r) for r in got] == [(1, "flag", "true"), (1, "s", None), (2, "flag", None), (2, "s", "x")]


def test_union_relations_superset(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2.5, True)], "id double, flag boolean")
    out = R.union_relations({"a": a, "b": b})
    assert out.columns == ["id", "name", "flag", "source_relation"]
    assert dict(out.dtypes)["id"] == "int"
    assert sorted(out.collect(), key=lambda r: r.source_relation)[1].flag is True
    with pytest.raises(ValueError):
        R.union_relations({"a": a}, include=["id"], exclude=["name"])


def test_generate_series_and_date_spine(spark):
    assert [r[0] for r in R.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        R.generate_series(spark, 0)
    days = R.date_spine(spark, "day", "2018-01-01", "2018-01-10").collect()
    assert len(days) == 9 and days[0][0] == dt.datetime(2018, 1, 1)
    months = R.date_spine(spark, "month", "2018-01-31", "2018-03-01").collect()
    assert len(months) == 2


def test_select_star_rename_wins(spark):
    df = spark.createDataFrame([(1, "a", "b")], "Id int, Name string, drop_me string")
    out = R.select_star(df, exclude=["DROP_ME"], prefix="p_", rename={"id": "key"})
    assert out.columns == ["key", "p_Name"]


def test_blank_to_null_does_not_trim(spark):
    df = spark.createDataFrame([("", " ", 1)], "a string, b string, c int")
    assert tuple(R.blank_to_null(df).first()) == (None, " ", 1)


def test_load_seed_trims_header(spark, tmp_path):
    from hirelens.sources.seeds import EXCLUSIONS_SCHEMA, load_seed
    path = tmp_path / "exclusions.csv"
    # A made-up seed file whose header carries a trailing space.
    path.write_text("skill_name,exclusion_regex \nGo,Go-\nR,R&D\n")
    rows = load_seed(spark, str(path), EXCLUSIONS_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [("Go", "Go-"), ("R", "R&D")]


def test_label_and_role_operators(spark):
    df = spark.createDataFrame([(" acme ", "Senior Data Engineer"), (None, None)], "e string, t string")
    out = R.classify_roles(R.normalize_labels(df, ["e"]), "t").collect()
    assert [tuple(r) for r in out] == [("ACME", "Senior Data Engineer", "Data Engineer"),
                                       ("UNKNOWN", None, "Other")]


def test_union_by_pattern_from_catalog(spark):
    spark.createDataFrame([(1,)], "a int").createOrReplaceTempView("job_x")
    spark.createDataFrame([(2.0, "b")], "a double, b string").createOrReplaceTempView("JOB_Y")
    spark.createDataFrame([(3,)], "a int").createOrReplaceTempView("other_z")
    tables = {k: v for k, v in R.catalog_tables(spark).items() if k.lower() in ("job_x", "job_y", "other_z")}
    out = R.union_by_pattern(tables, "JOB_%")
    assert sorted(r.source_relation.lower() for r in out.collect()) == ["job_x", "job_y"]


def test_strict_staging_fails_on_bad_values(spark):
    import json
    from pyspark.errors import PySparkException
    from hirelens.plans.staging import stage_postings
    # A made-up raw document whose salary is text.
    doc = json.dumps({"parameters": {"query": "q"}, "data": [{"job_id": "1", "job_min_salary": "competitive"}]})
    raw = spark.createDataFrame([("f", None, None, doc)],
                                "file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string")
    assert stage_postings(raw).first().min_salary is None
    with pytest.raises(PySparkException):
        stage_postings(raw, strict=True).collect()


def test_staging_reports_incomplete_rows(spark, tmp_path):
    import json
    from hirelens.plans.staging import stage_with_report
    # A made-up raw document: one complete posting, one without an employer.
    doc = json.dumps({"parameters": {"query": "q"}, "data": [
        {"job_id": "1", "job_uid": "u", "job_title": "t", "employer_name": "e"},
        {"job_id": "2", "job_uid": "v", "job_title": "t"}]})
    raw = spark.createDataFrame([("f", None, None, doc)],
                                "file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string")
    staged = stage_with_report(spark, raw, str(tmp_path / "incomplete"))
    assert staged.count() == 2
    assert [r.job_id for r in spark.read.parquet(str(tmp_path / "incomplete")).collect()] == ["2"]


def test_publish_replaces_whole_and_survives_failure(spark, tmp_path):
    from pyspark.errors import PySparkException
    from hirelens.sources.publish import publish_tables, read_published
    root = str(tmp_path / "star")
    publish_tables({"t": spark.createDataFrame([(1,)], "x int")}, root)
    publish_tables({"t": spark.createDataFrame([(2,), (3,)], "x int")}, root)
    assert sorted(r.x for r in read_published(spark, root, "t").collect()) == [2, 3]
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                                    .otherwise(F.col("id")).cast("int").alias("x"))
    with pytest.raises(PySparkException):
        publish_tables({"t": spark.createDataFrame([(9,)], "x int"), "u": failing}, root)
    assert sorted(r.x for r in read_published(spark, root, "t").collect()) == [2, 3]


def test_pivot_distinct_aggregates(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "red"), ("S", "blue")], "size string, color string")
    counts = R.pivot_values(df, "size", "color", ["red"], agg="count", distinct=True).first()
    assert counts["red"] == 2          # distinct values of the 1/0 indicator: {1, 0}
    sums = R.pivot_values(df, "size", "color", ["red"], agg="sum", distinct=True).first()
    assert sums["red"] == 1


def test_union_override_filter_and_top_values_filter(spark):
    a = spark.createDataFrame([(1, "x"), (5, "y")], "id int, name string")
    b = spark.createDataFrame([(2.5, "z")], "id double, name string")
    out = R.union_relations({"a": a, "b": b}, column_override={"ID": "double"},
                            source_column=None, where="id < 3")
    assert out.columns == ["id", "name"] and dict(out.dtypes)["id"] == "double"
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, "x"), (2.5, "z")]
    pubs = spark.createDataFrame([(p,) for p in ["A", "A", "B", None, None, "C"]], "p string")
    top = R.top_values(pubs, "p", max_records=2, where="p IS NOT NULL")
    assert [tuple(r) for r in top.collect()] == [("A", 2), ("B", 1)]
    ties = R.top_values(pubs, "p", max_records=3)
    assert [tuple(r) for r in ties.collect()] == [(None, 2), ("A", 2), ("B", 1)]
