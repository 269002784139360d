"""How job boards overlap: postings that several boards list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.keys import surrogate_key
from hirelens.plans.staging import STAGE_POSTINGS_SQL, stage_postings
from hirelens.plans.star import key_sql, publish
from hirelens.session import use_utc
from hirelens.sources.tables import read_table, saved


def posting_boards(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Postings that two or more boards list, with the sorted names in ``boards``.

    The history keeps one board per scrape, so the staged rows, which hold all
    of them, count too.  A posting's list is bounded by the number of boards.
    """
    listings = (history.select("job_posting_sk", "job_publisher")
                .unionByName(staged.select(surrogate_key("job_uid", "employer_name").alias("job_posting_sk"), "job_publisher")))
    return (listings.where(F.col("job_publisher").isNotNull()).groupBy("job_posting_sk")
            .agg(F.sort_array(F.collect_set("job_publisher")).alias("boards")).where(F.size("boards") > 1))


def publisher_overlap(boards: DataFrame) -> DataFrame:
    """Postings that each pair of boards shares, most first.

    Equal lists are counted before they are split into pairs, so the pairs grow
    with the number of different lists, not with the postings."""
    lists = boards.groupBy("boards").agg(F.count("*").alias("postings"))
    firsts = lists.select("boards", "postings", F.posexplode("boards").alias("place", "publisher_a"))
    later = F.slice("boards", F.col("place") + 2, F.size("boards"))
    return (firsts.select("publisher_a", F.explode(later).alias("publisher_b"), "postings")
            .groupBy("publisher_a", "publisher_b").agg(F.sum("postings").alias("shared_postings"))
            .orderBy(F.desc("shared_postings"), "publisher_a", "publisher_b"))


def run_publisher_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of boards per posting as ``posting_boards``; return the overlap of boards."""
    use_utc(spark)
    boards = saved(posting_boards(read_table(spark, data_dir, "job_history"), stage_postings(read_table(spark, data_dir, "raw_jobs"))), "posting_boards")
    publish(spark, "posting_boards", boards.select("job_posting_sk", F.size("boards").alias("board_count")))
    return publisher_overlap(boards)


# Reference SQL (DuckDB).
PUBLISHER_OVERLAP_SQL = f"""
WITH staged AS ({STAGE_POSTINGS_SQL}),
listed AS (SELECT job_posting_sk, job_publisher AS board FROM job_history
           UNION SELECT {key_sql('job_uid', 'employer_name')}, job_publisher FROM staged)
SELECT a.board AS publisher_a, b.board AS publisher_b, count(*)::BIGINT AS shared_postings
FROM listed a JOIN listed b ON a.job_posting_sk = b.job_posting_sk AND a.board < b.board GROUP BY ALL
"""
