"""Employer groups, posting versions, terms, audit, validation, refresh and
seeds against plain Python and reference SQL.  All postings are made up."""

import csv
import datetime as dt
import json
import os
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from compare import assert_matches, rows_of
from hirelens.operators.graph import connected_components
from hirelens.plans import audit, employers, terms, validation, versions, warehouse
from hirelens.plans.history import posting_history
from hirelens.plans.staging import stage_postings
from hirelens.plans.star import dim_skills
from hirelens.sources import landing as L
from hirelens.sources.publish import current_paths, publish_rows, publish_tables, read_published, unused_folders
from hirelens.sources.seeds import EXCLUSIONS_SCHEMA, TAXONOMY_SCHEMA, load_seed, publish_seeds
from hirelens.sources.tables import read_table

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 9, 1, tzinfo=UTC)

SQL_JOBS = {
    "resolve_employers": (employers.run_resolve_employers, employers.RESOLVE_EMPLOYERS_SQL),
    "posting_versions": (versions.run_posting_versions, versions.POSTING_VERSIONS_SQL),
    "uncovered_terms": (terms.run_uncovered_terms, terms.UNCOVERED_TERMS_SQL),
    "audit_history": (audit.run_audit_history, audit.AUDIT_HISTORY_SQL),
    "validate_warehouse": (validation.run_validate_warehouse, validation.VALIDATE_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_matches_reference_sql(spark, name, data_set):
    run, sql = SQL_JOBS[name]
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data_set)
    assert assert_matches(run(spark, data_dir), sql, data_dir)


def test_components_of_paths_stars_and_loops(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(30)] + [("z", f"s{i}") for i in range(9)] + [("q", "q"), (None, "z")]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert found == {f"n{i:02}": "n00" for i in range(31)} | {n: "s0" for n in ["z", *(f"s{i}" for i in range(9))]}


def test_employer_groups_equal_a_plain_search(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *(f"u{i}" for i in range(40))]), rng.choice([None, "", *(f"Employer {i}" for i in range(45))])) for _ in range(70)]
    group = {}
    for _, name in rows:
        if name is not None:
            group[name.upper()] = {name.upper()}
    for uid in {u for u, _ in rows if u}:
        names = {n.upper() for u, n in rows if u == uid and n is not None}
        joined = set().union(*(group[n] for n in names)) if names else set()
        for n in joined:
            group[n] = joined
    expected = {(n, min(g), len(g), len({u for u, e in rows if u and e is not None and e.upper() in g})) for n, g in group.items()}
    got = employers.resolve_employers(spark.createDataFrame(rows, "job_uid string, employer_name string"))
    assert {tuple(r) for r in got.collect()} == expected and max(len(g) for g in group.values()) > 2
    assert employers.resolve_employers(spark.createDataFrame([], "job_uid string, employer_name string")).count() == 0


def test_words_come_once_per_posting(spark):
    texts = [("a", "Data Engineer", "Spark and SQL", 2), ("a", "Data Engineer", "spark and sql, dbt", 1), ("a", "Data Engineer", "SQL", 3), ("a", "Cook", "SQL", 0),
             ("b", "BI Engineer", None, 0), *(("c", "BI Engineer", f"sql w{i % 30}" + "!" * i, i) for i in range(terms.TEXTS_AT_ONCE * 2))]
    history = spark.createDataFrame([(p, title, text, DAY + dt.timedelta(days=n)) for p, title, text, n in texts],
                                    "job_posting_sk string, job_title string, job_description string, scraped_at timestamp")
    found = [(r.tracked, r.term, (r.seen - DAY.date()).days) for r in terms.posting_words(history).where("posting IS NULL").collect()]
    assert sorted(found) == [(False, "sql", 0), (True, "and", 1), (True, "dbt", 1), (True, "spark", 1), (True, "sql", 1)]
    report = {r.term: (r.tracked_postings, r.other_postings, (r.first_seen_date - DAY.date()).days)
              for r in terms.uncovered_terms(history, spark.createDataFrame([("and",)], "match_text string")).collect()}
    assert report == {"spark": (1, 0, 1), "dbt": (1, 0, 1), "sql": (2, 1, 0), **{f"w{i}": (1, 0, i) for i in range(30)}}


def test_versions_equal_a_plain_walk(spark):
    rng, rows = random.Random(2), []
    for _ in range(400):
        rows.append((rng.choice(["a", "b", "c"]), DAY + dt.timedelta(hours=rng.randrange(80)), rng.choice([None, "x", "y"]),
                     rng.choice([None, "t", "T"]), rng.choice([None, True, False])))
    expected = set()
    for sk in "abc":
        best = {}
        for _, at, board, title, remote in (r for r in rows if r[0] == sk):
            order = (board is not None, [-ord(c) for c in board or ""], title is not None, title or "", remote is not None, bool(remote))
            if at not in best or order < best[at][0]:
                best[at] = (order, (title, remote))
        runs = []
        for at in sorted(best):
            if runs and runs[-1][2] == best[at][1]:
                runs[-1][1] += 1
            else:
                runs.append([at, 1, best[at][1]])
        expected |= {(sk, i + 1, run[0], runs[i + 1][0] if i + 1 < len(runs) else None, run[1], *run[2]) for i, run in enumerate(runs)}
    table = spark.createDataFrame(rows, "job_posting_sk string, scraped_at timestamp, job_publisher string, job_title string, is_remote boolean")
    got = versions.posting_versions(table, ("job_title", "is_remote"))
    stamp = lambda t: t and t.astimezone(UTC)
    assert {(r[0], r[1], stamp(r[2]), stamp(r[3]), *r[4:]) for r in got.collect()} == expected


ODD_TEXTS = [" spaced ", "a,b", 'say "hi"', "back\\slash\\", "two\nlines", "cr\rlf\r\nend\r", "null", "007", "😀é", '"', "\t", "\\N"]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_seed_texts_come_back_unchanged(spark, tmp_path, line_end):
    rows = [(t, ODD_TEXTS[-i], None if i % 3 else t, "standard") for i, t in enumerate(ODD_TEXTS)]
    for name, header, content in (("skill_lookup", ["skill_category", "skill_name", "match_text", "match_type"], rows),
                                  ("skill_exclusions", ["exclusion_regex ", "skill_name"], [(b, a) for a, b, *_ in rows])):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows([header, *content])
    assert [tuple(r) for r in load_seed(spark, str(tmp_path / "skill_lookup.csv"), TAXONOMY_SCHEMA).collect()] == rows
    for _ in range(2):
        tables = publish_seeds(spark, str(tmp_path), str(tmp_path / "published"))
        assert {tuple(r) for r in tables["skill_exclusions"].collect()} == {(a, b) for a, b, *_ in rows}
        assert tables["skill_lookup"].count() == len(rows)
    assert load_seed(spark, str(tmp_path / "skill_lookup.csv"), EXCLUSIONS_SCHEMA).where("exclusion_regex IS NOT NULL").count() == 0


def test_published_table_grows_by_folders(spark, tmp_path):
    root = str(tmp_path)
    table = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    publish_tables({"t": table(1, 2)}, root)
    before = read_published(spark, root, "t")
    assert publish_rows(table(3).withColumn("new", F.lit("x")), root, "t") and not publish_rows(table(), root, "t")
    assert sorted(tuple(r) for r in read_published(spark, root, "t").collect()) == [(1, None), (2, None), (3, "x")]
    publish_tables({"t": table(9)}, root)
    assert before.count() == 2 and read_published(spark, root, "t").count() == 1
    assert len(unused_folders(root, "t")) == 3 and unused_folders(root, "absent") == []


def response(i, query, at, employer, status=200, body=None):
    posting = {"job_uid": f"u{i}", "employer_name": employer, "job_id": f"j{i}", "job_title": "Data Engineer", "job_description": f"python {i}"}
    return i, query, status, at, body or json.dumps({"parameters": {"query": query}, "data": [posting]})


def test_refresh_runs_again_after_a_stop_and_adds_nothing_twice(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    taxonomy = spark.createDataFrame([("Language", "Python", "python", "standard")], TAXONOMY_SCHEMA)
    exclusions = spark.createDataFrame([], EXCLUSIONS_SCHEMA)
    warehouse.adopt(spark.createDataFrame([], L.RAW_SCHEMA), root, warehouse.RAW)
    warehouse.adopt(posting_history(stage_postings(spark.createDataFrame([], L.RAW_SCHEMA))), root, warehouse.HISTORY)
    rows = [response(1, "data", DAY, "Acme"), response(2, "data", DAY, "Acme"), response(3, "etl jobs", DAY, "Bolt"),
            response(4, "data", DAY, "x", 500), response(5, "bad", DAY, "x", body="[1]"), response(6, "bad", DAY, "x", body="{")]
    responses = lambda rows: spark.createDataFrame(rows, "response_id long, search_query string, status int, fetched_at timestamp, body string")
    refresh = lambda rows: rows_of(warehouse.refresh_warehouse(spark, responses(rows), taxonomy, exclusions, root))
    contents = lambda: [sorted(map(str, read_published(spark, root, name).collect())) for name in
                        (warehouse.RAW, warehouse.HISTORY, warehouse.UNLANDED, "dim_employer", "fct_job_postings_snapshot")]
    with monkeypatch.context() as stop:  # the first run stops once its files have landed
        stop.delattr(warehouse, "load_landed")
        with pytest.raises(NameError):
            warehouse.refresh_warehouse(spark, responses(rows), taxonomy, exclusions, root)
    later = [response(7, "data", DAY + dt.timedelta(days=1), "Acme")]
    assert refresh(later) == [("Python", 100.0, 0.0, 0.0)]
    assert {r.job_uid for r in read_published(spark, root, warehouse.HISTORY).collect()} == {"u2", "u3", "u7"}
    assert refresh(rows) == [("Python", 100.0, 0.0, 0.0)]
    assert {(r.response_id, r.reason) for r in read_published(spark, root, warehouse.UNLANDED).collect()} == {
        (1, "another response has its object key"), (5, "no JSON object"), (6, "no JSON object")}
    first = contents()
    assert len(first[0]) == 3 and refresh(rows) == [("Python", 100.0, 0.0, 0.0)] and contents() == first


def test_adopted_history_stays_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "new_run_dir", lambda spark, label: str(tmp_path))
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    warehouse.run_refresh_warehouse(spark, data_dir)
    adopted = spark.read.parquet(current_paths(str(tmp_path), warehouse.HISTORY)[0])
    assert adopted.collect() == read_table(spark, data_dir, "job_history").collect()


def test_a_check_that_cannot_run_fails_alone(spark, tmp_path):
    frames = {"stg_jobs": "job_id string, job_uid string, job_title string, employer_name string",
              "dim_employer": "employer_sk string, employer_name string", "dim_location": "location_sk string, job_city string, job_state string, job_country string",
              "dim_skills": "skill_sk string, skill_name string, skill_category string", "bridge_job_skills": "job_posting_sk string, skill_sk string",
              "fct_job_postings_snapshot": "fct_job_postings_sk string, job_posting_sk string, employer_sk string, location_sk string, scraped_at timestamp",
              "skill_lookup": "skill_name string, skill_category string, match_text string",
              "job_history": "job_posting_sk string, scraped_at timestamp, job_uid string, employer_name string, job_city string, job_state string, job_country string"}
    tables = {name: partial(spark.createDataFrame, [], schema) for name, schema in frames.items()}
    tables["bridge_job_skills"] = partial(spark.createDataFrame, [("p", "s"), ("p", "s"), ("p", None), (None, None), (None, None)], frames["bridge_job_skills"])
    tables["dim_employer"] = lambda: spark.read.parquet(str(tmp_path / "absent"))
    report = {(r.table_name, r.check_name, r.column_names): (r.failures, r.failed) for r in validation.validate_warehouse(spark, tables, str(tmp_path)).collect()}
    assert len(report) == 37
    bad = {k: v for k, v in report.items() if v != (0, False)}
    unknown = {k for k, v in bad.items() if v == (None, True)}
    assert unknown == {k for k in report if k[0] == "dim_employer" or k[2] == "employer_sk" and k[1] == "relationships"}
    assert {k[1:]: v for k, v in bad.items() if k not in unknown} == {
        ("not_null", "job_posting_sk"): (2, True), ("not_null", "skill_sk"): (3, True), ("unique_combination", "job_posting_sk,skill_sk"): (2, True), ("relationships", "skill_sk"): (2, True)}
