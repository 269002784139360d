"""Landing, loading and streaming jobs: brute-force and round-trip checks."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from hirelens.plans import history as H
from hirelens.sources import landing as L
from hirelens.sources.tables import read_table

HIGH = re.compile(r"[dD][89abAB][0-9a-fA-F]{2}")
LOW = re.compile(r"[dD][c-fC-F][0-9a-fA-F]{2}")


def repair_by_hand(text):
    """Reference repair: scan escapes left to right."""
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        if i + 1 < n and text[i + 1] == "u" and i + 6 <= n:
            hexpart = text[i + 2:i + 6]
            if HIGH.fullmatch(hexpart):
                nxt = text[i + 6:i + 12]
                if len(nxt) == 6 and nxt.startswith("\\u") and LOW.fullmatch(nxt[2:]):
                    out.append(text[i:i + 12])
                    i += 12
                    continue
                out.append("�")
                i += 6
                continue
            if LOW.fullmatch(hexpart):
                out.append("�")
                i += 6
                continue
        out.append(text[i:i + 2])
        i += 2
    return "".join(out)


def test_history_rerun_adds_nothing(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_table(spark, data_dir, "raw_jobs")
    path = str(tmp_path / "hist")
    H.write_history(read_table(spark, data_dir, "job_history"), path)
    first = H.build_posting_history(spark, raw, path).count()
    second = H.build_posting_history(spark, raw, path).count()
    assert first == second == H.run_build_posting_history(spark, data_dir).count()


def test_history_without_times_is_replaced_not_repeated(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = read_table(spark, data_dir, "raw_jobs").withColumn("source_ingest_timestamp", F.lit(None).cast("timestamp"))
    paths = [str(tmp_path / name) for name in ("none", "first", "second")]
    first = H.build_posting_history(spark, raw, paths[0], output_path=paths[1]).count()
    assert H.build_posting_history(spark, raw, paths[1], output_path=paths[2]).count() == first > 0


def test_backfill_append_path_equals_daily_replay(spark, tmp_path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, data_dir, "raw_jobs")
    from hirelens.sources.tables import table_path
    src = table_path(data_dir, "job_history")
    fast = H.backfill_history_daily(spark, raw, src, str(tmp_path / "fast"))
    slow = H.backfill_history_daily(spark, raw, src, str(tmp_path / "slow"), method="replay")
    cols = fast.columns
    assert sorted(fast.collect(), key=str) == sorted(slow.select(cols).collect(), key=str)


def test_landed_file_names_are_decoded(spark, tmp_path):
    root = tmp_path / "land"
    folder = root / "raw" / "jobs" / "ingest_date=2026-09-01"
    folder.mkdir(parents=True)
    # Made-up file names with characters that URIs encode or treat specially.
    names = ["c++ developer_20260901_000000.json", "data 100%_20260901_000000.json",
             "ingénieur_20260901_000000.json"]
    for n in names:
        (folder / n).write_text('{"a": 1}')
    got = sorted(r.file_name for r in L.read_landing(spark, str(root)).collect())
    assert got == sorted(f"raw/jobs/ingest_date=2026-09-01/{n}" for n in names)


def test_append_new_columns_report(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = H.run_append_new_columns(spark, data_dir).orderBy("position").collect()
    schema = read_table(spark, data_dir, "job_history").schema
    assert [r.column_name for r in rows] == [f.name for f in schema.fields]
    assert [r.data_type for r in rows] == [f.dataType.simpleString() for f in schema.fields]
    assert all(r.in_target for r in rows)
    assert [r.column_name for r in rows if not r.in_updates] == ["job_latitude", "job_longitude"]


def test_repair_goes_on_after_a_malformed_escape(spark):
    from hirelens.sources.landing import repair_unicode
    # Made-up text: a broken escape, then a surrogate without its partner.
    df = spark.createDataFrame([(r'{"a":"\ud8zz","b":"\ud83d x"}',)], "body string")
    assert repair_unicode(df).first().body == r'{"a":"\ud8zz","b":"' + "\ufffd x\"}"


def test_times_without_a_date_are_missing(spark):
    from pyspark.sql import functions as F
    from hirelens.sources.landing import full_time
    df = spark.createDataFrame([("T10:00:00",), ("2026",), ("2026-09-01T10:00:00Z",)], "t string")
    assert [r[0] is None for r in df.select(full_time(F.col("t"))).collect()] == [True, True, False]


def test_month_spine_starts_where_asked(spark):
    from hirelens.operators.reshape import date_spine
    days = [r[0].date().isoformat() for r in date_spine(spark, "month", "2018-01-31", "2018-03-31").collect()]
    assert days == ["2018-01-31", "2018-02-28"]
