"""Versions of a posting: the periods in which its content stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.session import use_utc
from hirelens.sources.tables import read_table

#: A change in one of these begins a new version.
VERSIONED_FIELDS = ("job_title", "job_city", "job_state", "job_country", "job_description", "min_salary",
                    "max_salary", "salary_period", "employment_type", "is_remote")


def posting_versions(history: DataFrame, fields=VERSIONED_FIELDS) -> DataFrame:
    """One row per posting and longest run of snapshots with equal fields,
    with its period: ``valid_from`` its first scrape, ``valid_to`` the next
    version's (NULL for the last).

    Rows of one posting and scrape count once: the greatest publisher (a
    missing one first), then the least fields.  All steps share one shuffle by
    posting.  A posting has at most one snapshot per scrape, which bounds the
    rows that a task orders together.
    """
    rows = history.select("job_posting_sk", "scraped_at", "job_publisher", *fields).repartition("job_posting_sk")
    same_scrape = Window.partitionBy("job_posting_sk", "scraped_at").orderBy(
        F.desc_nulls_first("job_publisher"), *[F.asc_nulls_first(c) for c in fields])
    in_time = Window.partitionBy("job_posting_sk").orderBy("scraped_at")
    content = F.struct(*fields)
    snapshots = (rows.withColumn("_rank", F.row_number().over(same_scrape)).where("_rank = 1")
                 .select("job_posting_sk", "scraped_at", *fields, F.row_number().over(in_time).alias("_place"),
                         F.lag(content).over(in_time).alias("_before"),
                         F.count("*").over(Window.partitionBy("job_posting_sk")).alias("_all")))
    starts = snapshots.where((F.col("_place") == 1) | ~F.col("_before").eqNullSafe(content))
    return starts.select(
        "job_posting_sk", F.row_number().over(in_time).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(in_time).alias("valid_to"),
        (F.coalesce(F.lead("_place").over(in_time), F.col("_all") + 1) - F.col("_place")).alias("snapshots"), *fields)


def run_posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's postings as versions with their periods."""
    use_utc(spark)
    return posting_versions(read_table(spark, data_dir, "job_history"))


_FIELDS = ", ".join(VERSIONED_FIELDS)

# Reference SQL (DuckDB).
POSTING_VERSIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_posting_sk, scraped_at ORDER BY job_publisher DESC NULLS FIRST,
                               {", ".join(c + " ASC NULLS FIRST" for c in VERSIONED_FIELDS)}) AS r FROM job_history),
marked AS (
  SELECT *, CASE WHEN row({_FIELDS}) IS NOT DISTINCT FROM lag(row({_FIELDS})) OVER w AND row_number() OVER w > 1
                 THEN 0 ELSE 1 END AS starts
  FROM ranked WHERE r = 1 WINDOW w AS (PARTITION BY job_posting_sk ORDER BY scraped_at)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY job_posting_sk ORDER BY scraped_at) AS version FROM marked),
runs AS (SELECT job_posting_sk, version, min(scraped_at) AS valid_from, count(*)::BIGINT AS snapshots, {_FIELDS}
         FROM numbered GROUP BY job_posting_sk, version, {_FIELDS})
SELECT job_posting_sk, version::INTEGER AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY job_posting_sk ORDER BY version) AS valid_to, snapshots, {_FIELDS}
FROM runs
"""
