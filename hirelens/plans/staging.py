"""Stage raw JSON documents into one typed row per posting.

Each raw row holds a whole API response.  It is parsed once into a
``VARIANT``; the ``data`` array is exploded and each field is read with
``try_variant_get``, so a missing key, JSON null or unconvertible value gives
NULL instead of failing the job.  Staging is a narrow transformation: no
shuffle, so it scales with the number of files.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.windows import deduplicate
from hirelens.session import use_utc
from hirelens.sources.landing import full_time
from hirelens.sources.tables import read_table

# Posting keys in the API payload that are copied as text under the same name.
TEXT_FIELDS = ("job_id", "job_uid", "job_title", "job_publisher", "employer_name",
               "job_description", "job_city", "job_state", "job_country")
# All posting keys that staging reads.
PAYLOAD_KEYS = TEXT_FIELDS + ("job_min_salary", "job_max_salary", "job_salary_string", "job_salary_period",
                              "job_posted_at_datetime_utc", "job_employment_type", "job_is_remote", "job_apply_link")

STAGED_COLUMNS = (
    "file_name", "source_ingest_timestamp", "load_timestamp", "search_query",
    "job_id", "job_uid", "job_title", "job_publisher", "employer_name", "job_description",
    "job_city", "job_state", "job_country", "min_salary", "max_salary", "salary_range",
    "salary_period", "job_posted_at", "employment_type", "is_remote", "job_apply_link",
)

# The 17 posting fields carried into the history, in history order.
POSTING_FIELDS = (
    "job_id", "job_uid", "job_title", "job_publisher", "employer_name", "job_description",
    "job_city", "job_state", "job_country", "min_salary", "max_salary", "salary_range",
    "salary_period", "job_posted_at", "employment_type", "is_remote", "job_apply_link",
)


def _get(v: Column, key: str, dtype: str, strict: bool = False) -> Column:
    fn = F.variant_get if strict else F.try_variant_get
    return fn(v, f"$.{key}", dtype)


def _from_text(v: Column, key: str, dtype: str, strict: bool = False) -> Column:
    """A value read as its text, then converted: a JSON number is not taken
    as epoch seconds, nor a boolean as 1/0; anything unconvertible is NULL
    (an error with ``strict``)."""
    text = _get(v, key, "string", strict)
    return text.cast(dtype) if strict else text.try_cast(dtype)


def _flag(v: Column, key: str) -> Column:
    """JSON true/false, or the strings 'true'/'false' in any case."""
    text = F.lower(_get(v, key, "string"))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def flatten_payload(raw: DataFrame, payload_col: str = "raw_data",
                    carry: tuple = ("file_name", "source_ingest_timestamp", "load_timestamp"),
                    array_path: str = "$.data") -> DataFrame:
    """One row per element of the payload's ``data`` array, with lineage
    columns and ``parameters.query``; missing, null, empty or non-array data
    gives no rows.  Invalid JSON gives no rows either."""
    doc = F.try_parse_json(F.col(payload_col))
    return (raw.select(*carry, doc.alias("_doc"))
            .select(*carry,
                    F.try_variant_get("_doc", "$.parameters.query", "string").alias("search_query"),
                    F.explode(F.try_variant_get("_doc", array_path, "array<variant>")).alias("_p")))


def stage_postings(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed staged postings (21 columns) from raw documents.

    By default a value that cannot be converted (a salary of "competitive")
    becomes NULL; with ``strict`` such a value fails the job instead, for
    loads that must not pass bad data silently.
    """
    flat = flatten_payload(raw)
    p = F.col("_p")
    return flat.select(
        "file_name", "source_ingest_timestamp", "load_timestamp", "search_query",
        *[_get(p, k, "string", strict).alias(k) for k in TEXT_FIELDS],
        _from_text(p, "job_min_salary", "decimal(38,0)", strict).alias("min_salary"),
        _from_text(p, "job_max_salary", "decimal(38,0)", strict).alias("max_salary"),
        _get(p, "job_salary_string", "string", strict).alias("salary_range"),
        _get(p, "job_salary_period", "string", strict).alias("salary_period"),
        (_from_text(p, "job_posted_at_datetime_utc", "timestamp", strict) if strict
         else full_time(_get(p, "job_posted_at_datetime_utc", "string"))).cast("timestamp_ntz")
        .alias("job_posted_at"),
        _get(p, "job_employment_type", "string", strict).alias("employment_type"),
        _flag(p, "job_is_remote").alias("is_remote"),
        _get(p, "job_apply_link", "string", strict).alias("job_apply_link"),
    )


def incomplete_postings(staged: DataFrame) -> DataFrame:
    """Staged rows missing an identifying field (job_id, job_uid, job_title or
    employer_name): the rows a load report flags."""
    cond = None
    for c in ("job_id", "job_uid", "job_title", "employer_name"):
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return staged.where(cond)


SNAPSHOT_KEY = ("job_uid", "employer_name", "source_ingest_timestamp")


def deduplicate_snapshots(staged: DataFrame) -> DataFrame:
    """One staged row per (job_uid, employer_name, source_ingest_timestamp):
    the greatest publisher (missing first), then the smallest job_id
    (missing first), then the earliest load.  Rows still tied are ordered by
    their remaining columns, so the choice is the same on every run."""
    ordered = ("job_publisher", "job_id", "load_timestamp") + SNAPSHOT_KEY
    rest = [F.col(c).asc_nulls_first() for c in staged.columns if c not in ordered]
    return deduplicate(staged, list(SNAPSHOT_KEY),
                       [F.col("job_publisher").desc_nulls_first(),
                        F.col("job_id").asc_nulls_first(),
                        F.col("load_timestamp").asc_nulls_first(), *rest])


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "raw_jobs")


def stage_with_report(spark: SparkSession, raw: DataFrame, report_path: str) -> DataFrame:
    """Stage raw documents and write the staged rows missing an identifying
    field to ``report_path`` (a new Parquet table), logging their count.
    Returns all staged rows; the report does not filter them."""
    staged = stage_postings(raw)
    incomplete_postings(staged).write.mode("errorifexists").parquet(report_path)
    n = spark.read.parquet(report_path).count()
    if n:
        logging.getLogger(__name__).warning(
            "%d staged postings lack job_id, job_uid, job_title or employer_name; see %s",
            n, report_path)
    return staged


def run_stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed staged postings of the raw table, reporting incomplete ones."""
    from hirelens.session import new_run_dir
    return stage_with_report(spark, _raw(spark, data_dir),
                             new_run_dir(spark, "stage_postings") + "/incomplete")


def run_deduplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged row per posting per scrape, by the publisher rule."""
    return deduplicate_snapshots(stage_postings(_raw(spark, data_dir)))


# ------------------------------------------------- reference SQL (DuckDB)

STAGE_POSTINGS_SQL = """
WITH docs AS (
  SELECT file_name, source_ingest_timestamp, load_timestamp,
         CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS doc FROM raw_jobs),
elems AS (
  SELECT file_name, source_ingest_timestamp, load_timestamp,
         json_extract_string(doc, '$.parameters.query') AS search_query,
         unnest(CASE WHEN json_type(doc, '$.data') = 'ARRAY'
                     THEN CAST(json_extract(doc, '$.data') AS JSON[]) END) AS e
  FROM docs)
SELECT file_name, source_ingest_timestamp, load_timestamp, search_query,
  json_extract_string(e, '$.job_id') AS job_id,
  json_extract_string(e, '$.job_uid') AS job_uid,
  json_extract_string(e, '$.job_title') AS job_title,
  json_extract_string(e, '$.job_publisher') AS job_publisher,
  json_extract_string(e, '$.employer_name') AS employer_name,
  json_extract_string(e, '$.job_description') AS job_description,
  json_extract_string(e, '$.job_city') AS job_city,
  json_extract_string(e, '$.job_state') AS job_state,
  json_extract_string(e, '$.job_country') AS job_country,
  TRY_CAST(json_extract_string(e, '$.job_min_salary') AS DECIMAL(38,0)) AS min_salary,
  TRY_CAST(json_extract_string(e, '$.job_max_salary') AS DECIMAL(38,0)) AS max_salary,
  json_extract_string(e, '$.job_salary_string') AS salary_range,
  json_extract_string(e, '$.job_salary_period') AS salary_period,
  (TRY_CAST(json_extract_string(e, '$.job_posted_at_datetime_utc') AS TIMESTAMPTZ)
     AT TIME ZONE 'UTC') AS job_posted_at,
  json_extract_string(e, '$.job_employment_type') AS employment_type,
  CASE lower(json_extract_string(e, '$.job_is_remote')) WHEN 'true' THEN true
       WHEN 'false' THEN false END AS is_remote,
  json_extract_string(e, '$.job_apply_link') AS job_apply_link
FROM elems
"""

DEDUPLICATE_SNAPSHOTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY job_uid, employer_name, source_ingest_timestamp
    ORDER BY job_publisher DESC NULLS FIRST, job_id ASC NULLS FIRST,
             load_timestamp ASC NULLS FIRST, {", ".join(c + " ASC NULLS FIRST" for c in STAGED_COLUMNS
                                                   if c not in ("job_publisher", "job_id", "load_timestamp",
                                                                "job_uid", "employer_name",
                                                                "source_ingest_timestamp"))}) AS rn
  FROM ({STAGE_POSTINGS_SQL})) WHERE rn = 1
"""
