"""Does the history hold what the raw files brought?

An incremental build only takes files newer than the newest stored scrape.  A
posting from a late file, or one that was stored differently, is never repaired
by later builds; this audit finds such postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans.history import HISTORY_KEY
from hirelens.plans.staging import POSTING_FIELDS, STAGE_POSTINGS_SQL, stage_postings
from hirelens.session import use_utc
from hirelens.sources.tables import read_table

#: What staged and stored rows have in common, besides the scrape time.
COMPARED_FIELDS = (*POSTING_FIELDS, "search_term")


def _content(df: DataFrame) -> Column:
    """A digest of a row's compared fields, in which NULL differs from any text.
    Documents carry posting times in whole seconds, so those are cut to them."""
    fields = [F.date_trunc("second", c).cast("string").alias(c) if c == "job_posted_at" else F.col(c) for c in COMPARED_FIELDS]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def audit_history(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Postings of the raw documents, up to the history's newest scrape, that
    the history lacks (``missing``) or holds with other content (``changed``).

    Both sides are reduced to a digest per row where they lie: no text is
    shuffled.  Rows are counted per key and digest first, so a key with very
    many rows arrives as few.  Of the history only the time range of the raw
    documents is read.
    """
    newest = history.agg(F.max("scraped_at")).first()[0]
    first, last = raw.where(F.col("source_ingest_timestamp") <= F.lit(newest)).agg(
        F.min("source_ingest_timestamp"), F.max("source_ingest_timestamp")).first()
    due = F.col("source_ingest_timestamp").isNull() | (F.col("source_ingest_timestamp") <= F.lit(newest))
    staged = (stage_postings(raw.where(due if newest is not None else F.lit(False)))
              .withColumnRenamed("search_query", "search_term").withColumnRenamed("source_ingest_timestamp", "scraped_at"))
    stored = history.where(F.col("scraped_at").isNull() | F.col("scraped_at").between(F.lit(first), F.lit(last)))
    rows = (staged.select(*HISTORY_KEY, _content(staged).alias("content"), "file_name", F.lit(1).alias("staged"))
            .unionByName(stored.select(*HISTORY_KEY, _content(stored).alias("content"), F.lit(None).cast("string").alias("file_name"),
                                       F.lit(0).alias("staged"))))
    contents = rows.groupBy(*HISTORY_KEY, "content").agg(
        F.sum("staged").alias("staged"), F.count_if(F.col("staged") == 0).alias("stored"), F.min("file_name").alias("file_name"))
    keys = contents.groupBy(*HISTORY_KEY).agg(
        F.sum("staged").alias("staged_rows"), F.sum("stored").alias("stored"),
        F.max((F.col("staged") > 0) & (F.col("stored") > 0)).alias("agree"), F.min("file_name").alias("file_name"))
    return keys.where("staged_rows > 0 AND NOT agree").select(
        *HISTORY_KEY, F.when(F.col("stored") == 0, "missing").otherwise("changed").alias("problem"), "staged_rows", "file_name")


def run_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the raw table that the history lacks or holds differently."""
    use_utc(spark)
    return audit_history(read_table(spark, data_dir, "raw_jobs"), read_table(spark, data_dir, "job_history"))


# Reference SQL (DuckDB).
AUDIT_HISTORY_SQL = f"""
WITH s AS (
  SELECT * EXCLUDE (search_query, source_ingest_timestamp), search_query AS search_term, source_ingest_timestamp AS scraped_at
  FROM ({STAGE_POSTINGS_SQL})
  WHERE (SELECT count(*) FROM job_history) > 0
    AND (source_ingest_timestamp IS NULL OR source_ingest_timestamp <= (SELECT max(scraped_at) FROM job_history))),
same AS (
  SELECT s.job_uid, s.employer_name, s.scraped_at, s.file_name,
         EXISTS (SELECT 1 FROM job_history h WHERE {" AND ".join(f"h.{c} IS NOT DISTINCT FROM s.{c}" for c in HISTORY_KEY)}) AS stored,
         EXISTS (SELECT 1 FROM job_history h WHERE h.scraped_at IS NOT DISTINCT FROM s.scraped_at AND
                 date_trunc('second', h.job_posted_at) IS NOT DISTINCT FROM date_trunc('second', s.job_posted_at) AND
                 {" AND ".join(f"h.{c} IS NOT DISTINCT FROM s.{c}" for c in COMPARED_FIELDS if c != "job_posted_at")}) AS equal
  FROM s)
SELECT job_uid, employer_name, scraped_at, CASE WHEN bool_or(stored) THEN 'changed' ELSE 'missing' END AS problem,
       count(*)::BIGINT AS staged_rows, min(file_name) AS file_name
FROM same GROUP BY job_uid, employer_name, scraped_at HAVING NOT bool_or(equal)
"""
