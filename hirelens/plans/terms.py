"""Words of job descriptions that the skill taxonomy does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.labels import OTHER_ROLE, classify_role
from hirelens.plans.analytics import ROLE_SQL
from hirelens.session import use_utc
from hirelens.sources.tables import read_table

#: Texts of a posting that are compared with each other where they lie.
TEXTS_AT_ONCE = 20


def words(text: str | Column) -> Column:
    """The distinct words of a text: runs of a-z, 0-9 and _ in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), "[^a-z0-9_]+")), "")


def posting_words(history: DataFrame) -> DataFrame:
    """The words of each posting's descriptions with the day they were first seen,
    apart for tracked and other roles.

    Repeat scrapes of an unchanged text are reduced to one before it is split.  A
    posting's texts then lie together, oldest first, and each gives only the words
    that those before it lack, so a word comes once.  Postings with more than
    TEXTS_AT_ONCE texts repeat their words; only their rows name the ``posting``.
    """
    texts = (history.where(F.col("job_description").isNotNull())
             .groupBy("job_posting_sk", (classify_role("job_title") != OTHER_ROLE).alias("tracked"), "job_description")
             .agg(F.min(F.to_date("scraped_at")).alias("seen")))
    posting = Window.partitionBy("job_posting_sk", "tracked")
    before = F.collect_list("job_description").over(posting.orderBy(F.asc_nulls_last("seen")).rowsBetween(1 - TEXTS_AT_ONCE, -1))
    placed = texts.select("*", before.alias("before"), (F.count("*").over(posting) > TEXTS_AT_ONCE).alias("many"))
    new = F.when(F.col("many") | (F.size("before") == 0), words("job_description")).otherwise(
        F.array_except(words("job_description"), words(F.array_join("before", " "))))
    return placed.select("tracked", "seen", F.when(F.col("many"), F.col("job_posting_sk")).alias("posting"), F.explode(new).alias("term"))


def uncovered_terms(history: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Words in descriptions of tracked roles that no taxonomy pattern holds,
    with the postings they reach and the day they were first seen.

    Most words come once per posting and are counted where they arise, so only
    counts per word are shuffled, not a row per word and posting.
    """
    counted = posting_words(history).groupBy("term", "tracked", "posting").agg(F.count("*").alias("n"), F.min("seen").alias("seen"))
    postings = F.when(F.col("posting").isNull(), F.col("n")).otherwise(1)
    reach = counted.groupBy("term").agg(F.sum(F.when(F.col("tracked"), postings).otherwise(0)).alias("tracked_postings"),
                                        F.sum(F.when(F.col("tracked"), 0).otherwise(postings)).alias("other_postings"),
                                        F.min("seen").alias("first_seen_date"))
    known = taxonomy.select(F.explode(words("match_text")).alias("term")).distinct()
    return reach.where("tracked_postings > 0").join(known, "term", "left_anti")


def run_uncovered_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of tracked-role descriptions in the history that the taxonomy lacks."""
    use_utc(spark)
    return uncovered_terms(read_table(spark, data_dir, "job_history"), read_table(spark, data_dir, "skill_lookup"))


# Reference SQL (DuckDB).
UNCOVERED_TERMS_SQL = f"""
WITH found AS (
  SELECT job_posting_sk, {ROLE_SQL} <> 'Other' AS tracked, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(regexp_extract_all(lower(job_description), '[a-z0-9_]+')) AS term FROM job_history)
SELECT term, count(DISTINCT job_posting_sk) FILTER (WHERE tracked)::BIGINT AS tracked_postings,
       count(DISTINCT job_posting_sk) FILTER (WHERE NOT tracked)::BIGINT AS other_postings, min(day) AS first_seen_date
FROM found
WHERE term NOT IN (SELECT unnest(regexp_extract_all(lower(match_text), '[a-z0-9_]+')) FROM skill_lookup WHERE match_text IS NOT NULL)
GROUP BY term HAVING count(DISTINCT job_posting_sk) FILTER (WHERE tracked) > 0
"""
