"""One run from new API responses to the refreshed skill demand report.

A warehouse is a folder that holds the landed files, the raw table, the history,
the star schema and a list of responses that landed nothing.  Every step finds
out from the tables themselves what is left to do, and every table changes in
one step.  So a run that stopped anywhere can simply be repeated: it lands the
same files again, loads only files that the raw table lacks, and extends the
history only by newer scrapes.  One run at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.incremental import merge_upsert
from hirelens.operators.windows import deduplicate
from hirelens.plans.analytics import skill_demand, skill_demand_by_role
from hirelens.plans.history import HISTORY_KEY, new_history_rows
from hirelens.plans.ingest import API_NAME, SOURCE
from hirelens.plans.staging import stage_postings
from hirelens.plans.star import build_star_schema
from hirelens.session import new_run_dir, use_utc
from hirelens.sources import landing as L
from hirelens.sources.publish import current_paths, publish_rows, publish_tables, read_published, set_current, write_version
from hirelens.sources.tables import read_table

RAW, HISTORY, UNLANDED = "raw_jobs", "job_history", "unlanded_responses"


def adopt(df: DataFrame, root: str, name: str) -> None:
    """Take ``df`` over as the first version of a table that the warehouse does not have yet."""
    if not current_paths(root, name):
        set_current(root, name, write_version(df, root, name))


def land_once(responses: DataFrame, root: str, source: str = SOURCE, api_name: str = API_NAME) -> DataFrame:
    """Land the responses and return the manifest.  Of those with one object key
    the greatest ``response_id`` lands.  Successful responses that land nothing
    are published as a table with the reason."""
    stamped = L.stamp_envelopes(responses, source, api_name).withColumn("object_key", L.object_key("search_query", "fetched_at"))
    manifest = L.land_partitioned(deduplicate(stamped, ["object_key"], [F.desc("response_id")]), f"{root}/landing")
    left = responses.where("status = 200").join(manifest, "response_id", "left_anti")
    keys = manifest.select("object_key", F.lit("another response has its object key").alias("reason"))
    reasons = (left.select("response_id", "search_query", "fetched_at", L.object_key("search_query", "fetched_at").alias("object_key"),
                           F.try_variant_get(F.try_parse_json(L.repaired_text("body")), "$", "map<string,variant>").isNotNull().alias("is_object"))
               .join(keys, "object_key", "left")
               .select("response_id", "search_query", "fetched_at", F.when(F.col("is_object"), F.col("reason")).otherwise("no JSON object").alias("reason")))
    publish_tables({UNLANDED: reasons}, root)
    return manifest


def load_landed(spark: SparkSession, root: str, loaded_at: dt.datetime | None = None) -> None:
    """Load every landed file that the raw table lacks, those of runs that
    stopped before loading included, and make sure that none is left.  Only the
    date folders of such files are read."""
    landing = f"{root}/landing"

    def missing() -> DataFrame:
        listed = spark.read.schema(L.MANIFEST_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{landing}/{L.MANIFEST_DIR}")
        return listed.join(read_published(spark, root, RAW), F.col("object_key") == F.col("file_name"), "left_anti")

    folders = [f"{landing}/{L.LANDING_PREFIX}/ingest_date={row.ingest_date}" for row in missing().select("ingest_date").distinct().collect()]
    if folders:
        docs = L.parse_documents(L.landing_files(spark.read, folders), landing)
        loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        publish_rows(L.unloaded(docs, read_published(spark, root, RAW).select("file_name"), loaded_at), root, RAW)
        left = missing().count()
        if left:
            raise RuntimeError(f"{left} landed files are not in the raw table; the history was not extended")


def extend_history(spark: SparkSession, root: str) -> None:
    """Add the postings of raw documents newer than the newest stored scrape.
    Such rows match no stored one, so only they are written.  Each extension
    covers later scrapes than those before, so a filter by time skips the other files."""
    history = read_published(spark, root, HISTORY)
    newest = history.agg(F.max("scraped_at")).first()[0]
    raw = read_published(spark, root, RAW)
    if newest is not None:
        new = new_history_rows(stage_postings(raw.where(F.col("source_ingest_timestamp") > F.lit(newest))), None)
        publish_rows(new, root, HISTORY)
    else:
        merged = merge_upsert(history, new_history_rows(stage_postings(raw), None), HISTORY_KEY)
        set_current(root, HISTORY, write_version(merged, root, HISTORY))


def refresh_warehouse(spark: SparkSession, responses: DataFrame, taxonomy: DataFrame, exclusions: DataFrame, root: str) -> DataFrame:
    """Land and load new responses, extend the history, publish the star schema
    and return the skill demand report over it.  The warehouse in ``root`` needs
    a raw table and a history; ``adopt`` takes over existing or empty ones."""
    use_utc(spark)
    root = root.rstrip("/")
    land_once(responses, root)
    load_landed(spark, root)
    extend_history(spark, root)
    build_star_schema(spark, read_published(spark, root, HISTORY), taxonomy, exclusions, root)
    fact, bridge, skills = (read_published(spark, root, name) for name in ("fct_job_postings_snapshot", "bridge_job_skills", "dim_skills"))
    return skill_demand_by_role(skill_demand(fact, bridge, skills))


def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse that takes over the data set's raw table and history."""
    use_utc(spark)
    root = new_run_dir(spark, "warehouse")
    adopt(read_table(spark, data_dir, "raw_jobs"), root, RAW)
    adopt(read_table(spark, data_dir, "job_history"), root, HISTORY)
    return refresh_warehouse(spark, *(read_table(spark, data_dir, name) for name in ("job_responses", "skill_lookup", "skill_exclusions")), root)
