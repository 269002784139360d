"""Boards, catalog, demand cube, titles, taxonomy review, payload fields and alerts.  All postings are made up."""

import datetime as dt
import json
import os

import pytest

from compare import assert_matches
from hirelens.plans import boards, catalog, cube, payloads, taxonomy_review, titles
from hirelens.plans.star import star_root
from hirelens.sources.publish import read_published
from hirelens.streaming.alerts import alert_new_postings

SQL_JOBS = {
    "publisher_overlap": (boards.run_publisher_overlap, boards.PUBLISHER_OVERLAP_SQL),
    "posting_catalog": (catalog.run_posting_catalog, catalog.POSTING_CATALOG_SQL),
    "demand_cube": (cube.run_demand_cube, cube.DEMAND_CUBE_SQL),
    "untracked_titles": (titles.run_untracked_titles, titles.UNTRACKED_TITLES_SQL),
    "review_taxonomy": (taxonomy_review.run_review_taxonomy, taxonomy_review.REVIEW_TAXONOMY_SQL),
    "track_payload_fields": (payloads.run_track_payload_fields, payloads.TRACK_PAYLOAD_FIELDS_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_reference_sql(spark, name, data_set):
    run, sql = SQL_JOBS[name]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    assert assert_matches(run(spark, data_dir), sql, data_dir)


def test_boards_of_a_posting_are_published(spark):
    rows = [("p", b) for b in ("A", "B", "b", "A", None)] + [("q", "B"), ("q", "A"), ("r", "A"), ("r", None)]
    lists = boards.posting_boards(spark.createDataFrame(rows, "job_posting_sk string, job_publisher string"),
                                  spark.createDataFrame([], "job_uid string, employer_name string, job_publisher string"))
    assert [tuple(r) for r in boards.publisher_overlap(lists).collect()] == [("A", "B", 2), ("A", "b", 1), ("B", "b", 1)]
    boards.run_publisher_overlap(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert read_published(spark, star_root(spark), "posting_boards").where("board_count < 2").count() == 0


def test_titles_resemble_the_role_with_equal_skills(spark):
    history = spark.createDataFrame(
        [("a", "Data Engineer"), ("b", "DATA ENGINEER II"), ("c", "Pipeline Builder"), ("d", "pipeline builder"), ("d", "Pipeline Builder"),
         ("e", "Baker"), ("f", None), ("g", "BI Engineer")], "job_posting_sk string, job_title string")
    skills = spark.createDataFrame([("a", "sql"), ("b", "sql"), ("b", "spark"), ("c", "sql"), ("d", "sql"), ("d", "baking"), ("g", "excel")],
                                   "job_posting_sk string, skill_name string")
    got = {r.title: (r.postings, r.data_engineer, r.analytics_engineer, r.bi_engineer) for r in titles.untracked_titles(history, skills).collect()}
    assert got == {"pipeline builder": (2, pytest.approx(4 / 5), 0, 0), "baker": (1, 0, 0, 0)}


def test_review_tells_redundant_from_sole_patterns(spark):
    history = spark.createDataFrame([("a", "We use GO and golang."), ("b", "go home"), ("c", "Golang only"), ("d", "Go, but no gopher"), ("e", None)],
                                    "job_posting_sk string, job_description string")
    taxonomy = spark.createDataFrame([("Go", "Go", "contextual", "x"), ("Go", "Go", "contextual", "y"), ("Go", "golang", "standard", "x"),
                                      ("Go", "go", "typo", "x"), ("Go", None, "standard", "x"), (None, "home", "standard", "x")],
                                     "skill_name string, match_text string, match_type string, skill_category string")
    exclusions = spark.createDataFrame([("Go", "gopher"), ("Go", " "), (None, "go")], "skill_name string, exclusion_regex string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in taxonomy_review.review_taxonomy(history, taxonomy, exclusions).collect()}
    assert got == {("Go", "Go", "contextual"): (3, 1, 0, 0), ("Go", "golang", "standard"): (2, 2, 2, 2), ("Go", "go", "typo"): (3, 0, 0, 0),
                   ("Go", None, "standard"): (0, 0, 0, 0), (None, "home", "standard"): (1, 1, 1, 1)}


def test_fields_of_odd_documents():
    assert payloads.document_fields('{"a": [1, [2.5, null], {"b": true}], "a": "x", "é.ü": {}}') == {
        ("a", "array"): 1, ("a", "string"): 1, ("a[]", "number"): 1, ("a[]", "array"): 1, ("a[][]", "number"): 1, ("a[][]", "null"): 1,
        ("a[]", "object"): 1, ("a[].b", "boolean"): 1, ("é.ü", "object"): 1}
    assert payloads.document_fields('{"\\ud800": 1, "😀": ' + "9" * 5000 + "}") == {("�", "number"): 1, ("😀", "number"): 1}
    for other in (None, "", "[1]", "1", '{"a": NaN}', '{"a": 1', "{" * 3, "[" * 100000):
        assert not payloads.document_fields(other)


def test_alerts_survive_restarts_and_repeated_files(spark, tmp_path):
    schema = "file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string"
    at = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)

    def load(name, *posts):
        data = [{"job_uid": uid, "employer_name": employer, "job_title": title} for uid, employer, title in posts]
        spark.createDataFrame([(name, at, None, json.dumps({"data": data}))], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "raw"))

    history = spark.createDataFrame([("u1", "Acme"), ("u2", None)], "job_uid string, employer_name string")
    reported = []
    for posts in ([("u1", "Acme", "Data Engineer"), ("u1", "ACME", "Data Engineer"), ("u3", None, "Cook")],
                  [("u1", "ACME", "BI Engineer"), ("u3", None, "Data Engineer"), ("u2", None, "Data Engineer"), (None, None, "BI Engineer")],
                  [("u3", None, "Data Engineer"), (None, None, "BI Engineer")]):
        load("same name", *posts)
        alert_new_postings(spark.readStream.schema(schema).parquet(str(tmp_path / "raw")), history, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
        reported.append(sorted(map(tuple, spark.read.parquet(str(tmp_path / "alerts")).select("job_uid", "employer_name", "job_role").collect()), key=str))
    first, rest = ("u1", "ACME", "Data Engineer"), [("u3", None, "Data Engineer"), (None, None, "BI Engineer")]
    assert reported == [[first], sorted([first, *rest], key=str), sorted([first, *rest], key=str)]


def test_alerts_do_not_gather_the_history_on_the_driver(spark, tmp_path, capsys):
    document = json.dumps({"data": [{"job_uid": uid, "employer_name": None, "job_title": "Data Engineer"} for uid in ("u1", "u2", None)]})
    schema = "file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string"
    spark.createDataFrame([("a", None, None, document)], schema).write.parquet(str(tmp_path / "raw"))
    spark.createDataFrame([("u1", None), ("u1", None), ("u2", "Acme"), (None, None)], "job_uid string, employer_name string").write.parquet(str(tmp_path / "history"))
    query = alert_new_postings(spark.readStream.schema(schema).parquet(str(tmp_path / "raw")), spark.read.parquet(str(tmp_path / "history")),
                               str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "alerts")).select("job_uid", "employer_name").collect()] == [("u2", None)]


def test_empty_tables_give_empty_reports(spark):
    none = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "job_history.parquet")).limit(0)
    skills = spark.createDataFrame([], "job_posting_sk string, skill_name string")
    for job in (catalog.posting_catalog, cube.demand_cube, titles.untracked_titles):
        assert job(none, skills).count() == 0
