"""A hand-computed pipeline: raw files -> history -> star schema -> analyses.

The postings, employers and descriptions are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelens.operators.matching import apply_exclusions
from hirelens.plans import analytics as A
from hirelens.plans import checks as C
from hirelens.plans.history import posting_history
from hirelens.plans.staging import stage_postings
from hirelens.plans.star import (dim_employer, dim_location, dim_skills, skill_bridge,
                                 snapshot_fact)

UTC = dt.timezone.utc
STAMP1 = dt.datetime(2026, 9, 1, 6, 0, tzinfo=UTC)
STAMP2 = dt.datetime(2026, 9, 3, 6, 0, tzinfo=UTC)


def posting(job_id, uid, employer, publisher, title, city, state, country, remote, text):
    return {"job_id": job_id, "job_uid": uid, "employer_name": employer, "job_publisher": publisher,
            "job_title": title, "job_city": city, "job_state": state, "job_country": country,
            "job_is_remote": remote, "job_description": text}


FILE1 = [posting("j1", "u1", "Acme", "BoardA", "Senior Data Engineer", "Austin", "TX", "US", False, "Python and SQL Server"),
         posting("j2", "u1", "Acme", "BoardB", "Senior Data Engineer", "Austin", "TX", "US", False, "Python and MySQL"),
         posting("j3", "u2", " acme ", "BoardA", "Data Analytics Engineer", None, None, "US", True, "SQL; owns Go-To-Market metrics"),
         posting("j4", "u3", "Borealis", None, "Power BI Engineer", "Denver", "CO", "US", None, "R and sql"),
         posting("j5", "u3", "Borealis", "BoardA", "Power BI Engineer", "Denver", "CO", "US", True, "python")]
FILE2 = [posting("j6", "u1", "Acme", "BoardA", "Senior Data Engineer", "Austin", "TX", "US", True, "Python, golang"),
         posting("j7", "u1", "Acme Labs", "BoardA", "Data & AI Engineer", " austin", "tx", "US", False, "ready to go with SQL Server"),
         posting("j8", "u4", None, "BoardA", "Data Platform Engineer", None, None, None, False, None)]


def envelope(query, stamp, data):
    doc = {"parameters": {"query": query}, "data": data,
           "metadata": {"source_ingest_timestamp": stamp.isoformat()}}
    return json.dumps(doc)


@pytest.fixture(scope="module")
def golden(spark):
    loaded = dt.datetime(2026, 9, 4)
    raw = spark.createDataFrame([
        ("f1.json", STAMP1, loaded, envelope("data engineer", STAMP1, FILE1)),
        ("f2.json", STAMP2, loaded, envelope("data engineer", STAMP2, FILE2)),
        ("f3.json", STAMP2, loaded, envelope("data engineer", STAMP2, [])),
    ], "file_name string, source_ingest_timestamp timestamp, load_timestamp timestamp_ntz, raw_data string")
    taxonomy = spark.createDataFrame([
        ("Language", "Python", "python", "standard"), ("Language", "SQL", "sql", "standard"),
        ("Database", "SQL Server", "sql server", "standard"), ("Database", "MySQL", "mysql", "standard"),
        ("Language", "Go", "golang", "standard"), ("Language", "R", "R", "contextual"),
        ("Language", "Go", "Go", "contextual")],
        "skill_category string, skill_name string, match_text string, match_type string")
    exclusions = spark.createDataFrame([("Go", "Go-")], "skill_name string, exclusion_regex string")
    history = posting_history(stage_postings(raw)).cache()
    return history, taxonomy, exclusions


def test_history(golden):
    history, _, _ = golden
    assert sorted(r.job_id for r in history.collect()) == ["j2", "j3", "j4", "j6", "j7", "j8"]
    assert history.select("job_posting_sk").distinct().count() == 5


def test_dimensions_and_fact(golden):
    history, _, _ = golden
    assert sorted(r.employer_name for r in dim_employer(history).collect()) == \
        ["ACME", "ACME LABS", "BOREALIS", "UNKNOWN"]
    assert dim_location(history).count() == 4
    fact = {r.job_posting_sk + str(r.scraped_at): r for r in snapshot_fact(history).collect()}
    assert len(fact) == 6
    inactive = [r for r in fact.values() if not r.is_active]
    assert len(inactive) == 1 and inactive[0].scraped_at.day == 1
    acme = [r for r in fact.values() if r.employer_sk == inactive[0].employer_sk
            and r.job_posting_sk == inactive[0].job_posting_sk]
    assert {(r.first_seen_date, r.last_seen_date) for r in acme} == {(dt.date(2026, 9, 1), dt.date(2026, 9, 3))}


def test_bridge_modes(golden):
    history, taxonomy, exclusions = golden
    assert skill_bridge(history, taxonomy, exclusions).count() == 8
    assert skill_bridge(history, taxonomy, exclusions, mode="full").count() == 9
    full = apply_exclusions(history, taxonomy, exclusions, mode="full")
    u2 = history.where(F.col("job_uid") == "u2").first().job_posting_sk
    assert {r.skill_name for r in full.where(F.col("job_posting_sk") == u2).collect()} == {"SQL", "Go"}


def test_role_analyses(golden):
    history, taxonomy, exclusions = golden
    roles = {r.job_role: tuple(r)[1:] for r in A.remote_share_by_role(history).collect()}
    assert roles == {"Data Engineer": (2, 1, 50.0), "Analytics Engineer": (1, 1, 100.0),
                     "BI Engineer": (1, 0, 0.0)}
    assert {r.job_role: r.total_postings for r in A.postings_by_role(history).collect()} == \
        {"Data Engineer": 2, "Analytics Engineer": 1, "BI Engineer": 1}


def test_flagship(golden):
    history, taxonomy, exclusions = golden
    demand = A.skill_demand(history, skill_bridge(history, taxonomy, exclusions), dim_skills(taxonomy))
    wide = {r.skill: tuple(r)[1:] for r in A.skill_demand_by_role(demand).collect()}
    assert wide == {"SQL": (50.0, 100.0, 100.0), "Go": (50.0, 0.0, 0.0), "MySQL": (50.0, 0.0, 0.0),
                    "Python": (50.0, 0.0, 0.0), "SQL Server": (50.0, 0.0, 0.0), "R": (0.0, 0.0, 100.0)}


def test_checks(golden, spark):
    history, _, _ = golden
    assert A.key_collision_rate(history).first()[0] == pytest.approx(1 / 3)

    class T:
        job_history = history
    assert C.check_key_collisions(T).count() == 1
    assert [r.job_id for r in C.check_not_null(T).collect()] == ["j8"]
