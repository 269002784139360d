"""The posting history: one row per posting per scrape, never collapsed.

A build stages newly loaded raw documents, keeps those newer than the
history's high-water mark, deduplicates them per (job_uid, employer_name,
scrape time), keys them and merges them into the history.  The table is
stored partitioned by the UTC date of ``scraped_at``.  A merge only touches
the partitions of the scrape dates it brings, so an incremental run rewrites
a few days of data rather than the whole table: the touched partitions are
merged into a staging folder and then swapped in with dynamic partition
overwrite (Spark cannot overwrite files it is reading).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hirelens.functions.keys import surrogate_key
from hirelens.operators.incremental import (align_columns, column_report, high_water_filter,
                                            merge_upsert)
from hirelens.plans.staging import POSTING_FIELDS, deduplicate_snapshots, stage_postings
from hirelens.session import new_run_dir, use_utc
from hirelens.sources.tables import read_table, table_path

HISTORY_KEY = ["job_uid", "employer_name", "scraped_at"]
PARTITION_COL = "scrape_date"


def history_rows(staged: DataFrame, carry=()) -> DataFrame:
    """History-shaped rows from staged postings: posting key over the raw
    (unnormalized) uid and employer, the posting fields, and the scrape
    time and search term renamed; ``carry`` lists extra columns kept last."""
    return staged.select(
        surrogate_key("job_uid", "employer_name").alias("job_posting_sk"),
        *POSTING_FIELDS,
        F.col("source_ingest_timestamp").alias("scraped_at"),
        F.col("search_query").alias("search_term"), *carry)


def new_history_rows(staged: DataFrame, existing: DataFrame | None,
                     high_water: bool = True) -> DataFrame:
    """Deduplicated, keyed rows to merge; with ``high_water`` only rows newer
    than the newest scrape already in ``existing``."""
    src = staged
    if high_water and existing is not None:
        src = high_water_filter(staged, existing, "source_ingest_timestamp", "scraped_at")
    return history_rows(deduplicate_snapshots(src))


def posting_history(staged: DataFrame, existing: DataFrame | None = None,
                    high_water: bool = True) -> DataFrame:
    """The merged history as a DataFrame (no write)."""
    updates = new_history_rows(staged, existing, high_water)
    if existing is None:
        return updates
    return merge_upsert(existing, updates, HISTORY_KEY)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history with merged schemas, or None when absent."""
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException:
        return None
    return df


def _without_partition(df: DataFrame) -> DataFrame:
    return df.drop(PARTITION_COL) if PARTITION_COL in df.columns else df


def write_history(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write history rows partitioned by the UTC scrape date.

    The rows are rebalanced on the partition column first: adaptive
    execution then gives each date a few well-sized files (splitting a large
    day, merging small ones) instead of one file per task and date.
    """
    (df.withColumn(PARTITION_COL, F.to_date("scraped_at"))
     .hint("rebalance", PARTITION_COL)
     .write.mode(mode).partitionBy(PARTITION_COL).parquet(path))


def partition_values(df: DataFrame, column: str = PARTITION_COL) -> list:
    """Date values of a stored table's ``column=`` partition folders, read
    from its file listing (metadata only, no scan).  NULL stands for the
    default partition of rows without a value."""
    import re
    from urllib.parse import unquote
    found = set()
    for path in df.inputFiles():
        m = re.search(rf"/{re.escape(column)}=([^/]+)/", path)
        if m:
            value = unquote(m.group(1))
            found.add(None if value == "__HIVE_DEFAULT_PARTITION__"
                      else dt.date.fromisoformat(value))
    return list(found)


def partition_dates(df: DataFrame) -> list:
    """Scrape-date partition values of a stored history."""
    return partition_values(df, PARTITION_COL)


def _in_dates(dates: list):
    present = [d for d in dates if d is not None]
    cond = F.col(PARTITION_COL).isin(present) if present else F.lit(False)
    return (cond | F.col(PARTITION_COL).isNull()) if None in dates else cond


def stored_high_water(spark: SparkSession, stored: DataFrame):
    """Newest ``scraped_at`` of a stored history, read from its newest
    scrape-date partition only (partition pruning instead of a full scan)."""
    dates = [d for d in partition_dates(stored) if d is not None]
    if not dates:
        return stored.agg(F.max("scraped_at")).first()[0]
    return (stored.where(F.col(PARTITION_COL) == F.lit(max(dates)))
            .agg(F.max("scraped_at")).first()[0])


def merge_into_history(spark: SparkSession, path: str, updates: DataFrame,
                       staging_dir: str) -> int:
    """Merge ``updates`` into the stored history at ``path`` in place.

    The updates are staged first (computed once); the scrape dates they
    touch come from the staged folder's partition listing.  Only those
    partitions of the table are read, merged, staged and swapped in; every
    other partition is untouched.  Returns the number of partitions
    rewritten (0 leaves the table unchanged).
    """
    run = uuid.uuid4().hex
    staged_updates = f"{staging_dir.rstrip('/')}/updates-{run}"
    write_history(updates, staged_updates)
    updates = read_history(spark, staged_updates)
    if updates is None:
        return 0
    dates = partition_dates(updates)
    if not dates:
        return 0
    updates = updates.drop(PARTITION_COL)
    current = read_history(spark, path)
    if current is None:
        # No table yet: append, so nothing already at the path is replaced.
        write_history(updates, path, mode="append")
        return len(dates)
    touched = current.where(_in_dates(dates))
    merged = merge_upsert(_without_partition(touched), updates, HISTORY_KEY)
    staged_merge = f"{staging_dir.rstrip('/')}/merged-{run}"
    write_history(merged, staged_merge)
    (spark.read.option("mergeSchema", "true").parquet(staged_merge)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COL).parquet(path))
    return len(dates)


def build_posting_history(spark: SparkSession, raw: DataFrame, history_path: str,
                          output_path: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Incrementally extend the history from raw documents.

    With ``output_path`` None the table at ``history_path`` is updated in
    place: the high-water mark comes from its newest partition and only the
    touched partitions are rewritten.  Otherwise the full merged history is
    written to ``output_path`` and ``history_path`` is only read.  Returns the
    resulting table.  A rerun with the same raw rows adds nothing, because
    every row is then at or below the high-water mark.
    """
    use_utc(spark)
    existing = read_history(spark, history_path)
    staged = stage_postings(raw)
    if output_path is None:
        if existing is not None and PARTITION_COL in existing.columns:
            mark = stored_high_water(spark, existing)
            if mark is not None:
                staged = staged.where(F.col("source_ingest_timestamp") > F.lit(mark))
            updates = history_rows(deduplicate_snapshots(staged))
        else:
            updates = new_history_rows(staged, existing)
        work_dir = work_dir or new_run_dir(spark, "history-staging")
        merge_into_history(spark, history_path, updates, work_dir)
        target = history_path
    else:
        updates = new_history_rows(staged, existing)
        if existing is None:
            merged = updates
        elif existing.agg(F.max("scraped_at")).first()[0] is None:
            # Without a mark nothing was filtered, so updates can match stored rows without a time.
            merged = merge_upsert(_without_partition(existing), updates, HISTORY_KEY)
        else:
            # Updates are newer than every stored row, so none can match one.
            merged = align_columns(_without_partition(existing), updates)
        # A new table: never replace whatever may already be at output_path.
        write_history(merged, output_path, mode="errorifexists")
        target = output_path
    return _without_partition(read_history(spark, target))


def daily_high_water_marks(staged: DataFrame, start_mark) -> DataFrame:
    """(load_day, mark): the high-water mark each day's run meets.

    A day's run keeps rows newer than the table's newest scrape; every kept
    row is newer than all earlier ones, and a day that keeps anything keeps
    its newest row.  So the mark a day meets is the greatest of the starting
    mark and all earlier days' newest stamps: a running maximum over one row
    per day.
    """
    days = staged.groupBy("_load_day").agg(F.max("source_ingest_timestamp").alias("_day_max"))
    earlier = Window.orderBy("_load_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max("_day_max").over(earlier)
    start = F.lit(start_mark).cast("timestamp")
    mark = F.when(prior.isNull(), start).when(start.isNull(), prior) \
        .otherwise(F.greatest(prior, start))
    return days.select("_load_day", mark.alias("_mark"))


def backfill_history_daily(spark: SparkSession, raw: DataFrame, history_path: str,
                           output_path: str | None = None, work_dir: str | None = None,
                           method: str = "auto") -> DataFrame:
    """Replay the build once per load day, in date order, each run against
    the table the previous run wrote.  With ``output_path`` the starting
    table at ``history_path`` is copied there first; without it the stored
    history at ``history_path`` is extended in place.  The table is written
    after every day that adds rows.

    With a non-empty starting table, every row a day's run keeps is newer
    than everything in the table it meets, so its merge replaces nothing and
    is an append.  All days' kept rows are therefore staged in one pass
    (marks from ``daily_high_water_marks``; deduplication per key, which never
    spans two days) and appended day by day.  Without a starting mark, rows
    without a scrape time could collide across days, so each day runs the
    full in-place build instead (``method='replay'`` forces that path).
    """
    use_utc(spark)
    start = read_history(spark, history_path)
    if output_path is None:
        output_path = history_path
    elif start is not None:
        write_history(_without_partition(start), output_path, mode="errorifexists")
    if start is None:
        start_mark = None
    elif PARTITION_COL in start.columns:
        start_mark = stored_high_water(spark, start)
    else:
        start_mark = start.agg(F.max("scraped_at")).first()[0]
    raw = raw.withColumn("_load_day", F.to_date("load_timestamp"))
    if start_mark is None or method == "replay":
        days = sorted(r[0] for r in raw.select("_load_day").distinct().collect() if r[0] is not None)
        for day in days:
            build_posting_history(spark, raw.where(F.col("_load_day") == F.lit(day)).drop("_load_day"),
                                  output_path)
        return _without_partition(read_history(spark, output_path))
    work_dir = work_dir or new_run_dir(spark, "history-backfill")
    staged = stage_postings(raw.drop("_load_day")).withColumn("_load_day", F.to_date("load_timestamp"))
    # One row per load day: a calendar-bounded table, broadcast by design.
    marks = daily_high_water_marks(staged, start_mark)
    kept = (staged.join(F.broadcast(marks), "_load_day")
            .where(F.col("source_ingest_timestamp") > F.col("_mark")).drop("_mark"))
    per_day = f"{work_dir.rstrip('/')}/new_rows-{uuid.uuid4().hex}"
    rows = history_rows(deduplicate_snapshots(kept), carry=["_load_day"])
    rows.write.mode("errorifexists").partitionBy("_load_day").parquet(per_day)
    staged_rows = read_history(spark, per_day)
    if staged_rows is None:
        return _without_partition(read_history(spark, output_path))
    for day in sorted(d for d in partition_values(staged_rows, "_load_day") if d is not None):
        day_rows = staged_rows.where(F.col("_load_day") == F.lit(day)).drop("_load_day")
        write_history(day_rows, output_path, mode="append")
    return _without_partition(read_history(spark, output_path))


# ---------------------------------------------------------------- runners

def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "job_history")


def run_high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows newer than the newest scrape already in the history."""
    raw, history = _inputs(spark, data_dir)
    return high_water_filter(stage_postings(raw), history, "source_ingest_timestamp", "scraped_at")


def run_append_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's column set after appending staged rows (additive)."""
    raw, history = _inputs(spark, data_dir)
    return column_report(spark, history, history_rows(stage_postings(raw)))


def run_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated staged postings upserted into the history on posting and time."""
    raw, history = _inputs(spark, data_dir)
    updates = history_rows(deduplicate_snapshots(stage_postings(raw)))
    return merge_upsert(history, updates, HISTORY_KEY)


def run_build_posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history extended by newly loaded raw files (written, partitioned)."""
    raw, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "posting_history")
    return build_posting_history(spark, raw, table_path(data_dir, "job_history"), output_path=out)


def run_backfill_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rebuilt by one incremental run per load day, in order."""
    raw, _ = _inputs(spark, data_dir)
    out = new_run_dir(spark, "posting_history_backfill")
    return backfill_history_daily(spark, raw, table_path(data_dir, "job_history"), out)


# ------------------------------------------------- reference SQL (DuckDB)

def _history_rows_sql(src: str) -> str:
    from hirelens.plans.star import key_sql
    return f"""SELECT {key_sql('job_uid', 'employer_name')} AS job_posting_sk,
      {", ".join(POSTING_FIELDS)}, source_ingest_timestamp AS scraped_at,
      search_query AS search_term FROM ({src})"""


def _merge_sql(updates: str) -> str:
    hist_cols = ("job_posting_sk, job_uid, job_id, employer_name, job_title, job_publisher, "
                 "job_city, job_state, job_country, job_description, min_salary, max_salary, "
                 "salary_range, salary_period, job_posted_at, employment_type, is_remote, "
                 "job_apply_link, scraped_at, search_term")
    return f"""
WITH u AS ({updates})
SELECT * FROM job_history h WHERE NOT EXISTS (
  SELECT 1 FROM u WHERE u.job_uid IS NOT DISTINCT FROM h.job_uid
    AND u.employer_name IS NOT DISTINCT FROM h.employer_name
    AND u.scraped_at IS NOT DISTINCT FROM h.scraped_at)
UNION ALL
SELECT {hist_cols}, NULL::DOUBLE AS job_latitude, NULL::DOUBLE AS job_longitude FROM u
"""


def _sql():
    from hirelens.plans.staging import DEDUPLICATE_SNAPSHOTS_SQL, STAGE_POSTINGS_SQL
    high_water = f"""
SELECT * FROM ({STAGE_POSTINGS_SQL})
WHERE (SELECT max(scraped_at) FROM job_history) IS NULL
   OR source_ingest_timestamp > (SELECT max(scraped_at) FROM job_history)
"""
    dedup_hw = DEDUPLICATE_SNAPSHOTS_SQL.replace(f"FROM ({STAGE_POSTINGS_SQL})",
                                                 f"FROM ({high_water})")
    daily_kept = f"""
WITH d AS (SELECT *, CAST(load_timestamp AS DATE) AS load_day FROM ({STAGE_POSTINGS_SQL})),
m0 AS (SELECT max(scraped_at) AS m FROM job_history),
days AS (SELECT load_day, max(source_ingest_timestamp) AS mx FROM d GROUP BY 1),
marks AS (SELECT load_day, max(mx) OVER (ORDER BY load_day ROWS BETWEEN UNBOUNDED PRECEDING
                                         AND 1 PRECEDING) AS prior FROM days)
SELECT d.* EXCLUDE (load_day) FROM d JOIN marks USING (load_day), m0
WHERE d.source_ingest_timestamp > CASE WHEN marks.prior IS NULL THEN m0.m
                                       WHEN m0.m IS NULL THEN marks.prior
                                       ELSE greatest(marks.prior, m0.m) END
"""
    dedup_daily = DEDUPLICATE_SNAPSHOTS_SQL.replace(f"FROM ({STAGE_POSTINGS_SQL})",
                                                    f"FROM ({daily_kept})")
    return (high_water,
            _merge_sql(_history_rows_sql(DEDUPLICATE_SNAPSHOTS_SQL)),
            _merge_sql(_history_rows_sql(dedup_hw)),
            _merge_sql(_history_rows_sql(dedup_daily)))


(HIGH_WATER_FILTER_SQL, MERGE_UPSERT_SQL, BUILD_POSTING_HISTORY_SQL,
 BACKFILL_HISTORY_DAILY_SQL) = _sql()
