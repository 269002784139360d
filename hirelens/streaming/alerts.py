"""Alerts on new postings, from a stream of raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.keys import surrogate_key
from hirelens.functions.labels import OTHER_ROLE, classify_role
from hirelens.plans.staging import stage_postings

POSTING = ("job_uid", "employer_name")


def new_postings(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Postings in a tracked role that the history lacks, each once.

    On a stream the first row of a posting is reported when it arrives.  Spark's
    state keeps the keys of the postings reported, not their texts, so repeated
    scrapes and files bring no further alert, also after a restart.

    The history only grows, and as a hash table its keys take far more memory than
    file sizes suggest.  So both sides are shuffled, and it never passes the driver.
    """
    known = history.select(*[F.col(c).alias(f"known_{c}") for c in POSTING]).hint("merge")
    same = F.col("job_uid").eqNullSafe(F.col("known_job_uid")) & F.col("employer_name").eqNullSafe(F.col("known_employer_name"))
    return (stage_postings(raw).withColumn("job_role", classify_role("job_title")).where(F.col("job_role") != OTHER_ROLE)
            .join(known, same, "left_anti")
            .select(surrogate_key(*POSTING).alias("job_posting_sk"), *POSTING, "job_role", "job_title", "job_city", "job_state",
                    "is_remote", "job_apply_link", "source_ingest_timestamp")
            .dropDuplicates(POSTING))


def alert_new_postings(raw_stream: DataFrame, history: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True):
    """Append alerts on new postings to the table at ``alerts_path`` as files
    arrive.  The sink's log and the checkpoint make each alert appear exactly once."""
    writer = (new_postings(raw_stream, history).writeStream.format("parquet").outputMode("append")
              .option("path", alerts_path).option("checkpointLocation", checkpoint))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
