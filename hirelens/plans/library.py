"""Jobs built from the generic operators over the pipeline's tables:
projections, null handling, salary measures and histogram, link and
distance columns, pivots, unions and generated calendars and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import reshape as R
from hirelens.session import use_utc
from hirelens.sources.tables import list_tables, read_table

# Fixed parameters of the jobs below.
SELECT_STAR_EXCLUDE = ("JOB_DESCRIPTION", "job_apply_link")
SALARY_BUCKETS = (50000, 250000, 8)          # lo, hi, number of buckets
URL_PARAMETERS = ("utm_source", "ref")
DISTANCE_REFERENCE_POINT = (39.5, -98.35)     # (lat, lon) the distances are measured to
EMPLOYMENT_TYPES = ("FULLTIME", "CONTRACTOR", "PARTTIME", "INTERN")
TOP_PUBLISHERS = 5
TABLE_PATTERN = "JOB_%"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def run_select_star(spark, data_dir):
    """The history without its long text columns, prefixed, key renamed."""
    return R.select_star(_t(spark, data_dir, "job_history"), exclude=SELECT_STAR_EXCLUDE,
                         prefix="h_", rename={"job_posting_sk": "posting_key"})


def run_blank_to_null(spark, data_dir):
    """The history with empty strings turned into NULL in every text column."""
    return R.blank_to_null(_t(spark, data_dir, "job_history"))


def run_null_safe_measures(spark, data_dir):
    """Salary sum, spread and ratio per history row, NULL-safe."""
    return R.null_safe_measures(
        _t(spark, data_dir, "job_history"), keep=["job_posting_sk", "scraped_at"],
        add={"salary_sum": ["min_salary", "max_salary"]},
        subtract={"salary_spread": ["max_salary", "min_salary"]},
        divide={"salary_ratio": ("max_salary", "min_salary")})


def run_salary_histogram(spark, data_dir):
    """Yearly minimum salaries in eight equal-width buckets plus under/overflow."""
    lo, hi, n = SALARY_BUCKETS
    yearly = _t(spark, data_dir, "job_history").where(F.col("salary_period") == "YEAR")
    return R.bucket_histogram(yearly, "min_salary", lo, hi, n).orderBy("bucket")


def run_url_breakdown(spark, data_dir):
    """Host, path and two query parameters of each distinct apply link."""
    return R.url_breakdown(_t(spark, data_dir, "job_history"), "job_apply_link", URL_PARAMETERS)


def run_geo_distance(spark, data_dir):
    """Great-circle distance of each posting's coordinates to a fixed point."""
    lat2, lon2 = DISTANCE_REFERENCE_POINT
    h = _t(spark, data_dir, "job_history")
    pts = (h.select("job_posting_sk", "job_latitude", "job_longitude")
           .where(F.col("job_latitude").isNotNull() & F.col("job_longitude").isNotNull())
           .distinct())
    return pts.select("*",
                      R.geo_distance(pts, "job_latitude", "job_longitude", lat2, lon2, "mi")
                      .alias("distance_mi"),
                      R.geo_distance(pts, "job_latitude", "job_longitude", lat2, lon2, "km")
                      .alias("distance_km"))


def run_pivot_values(spark, data_dir):
    """Counts of each listed employment type per search term, zero-filled."""
    return R.pivot_values(_t(spark, data_dir, "job_history"), "search_term", "employment_type",
                          EMPLOYMENT_TYPES)


def run_unpivot_columns(spark, data_dir):
    """Run-log columns as (run, field name, text value) rows, NULLs kept."""
    runs = _t(spark, data_dir, "ingest_runs").select("run_id", "dag_run_name", "state",
                                                     "files_uploaded")
    return R.unpivot_columns(runs, keep=["run_id"])


def run_top_values(spark, data_dir):
    """The most frequent job publishers, most rows first."""
    return R.top_values(_t(spark, data_dir, "job_history"), "job_publisher", TOP_PUBLISHERS)


def run_union_relations(spark, data_dir):
    """Raw files and API responses unioned by column name, with their source."""
    return R.union_relations({"raw_jobs": _t(spark, data_dir, "raw_jobs"),
                              "job_responses": _t(spark, data_dir, "job_responses")})


def run_union_by_pattern(spark, data_dir):
    """Union of the data set's tables matching 'JOB_%' (except the history)."""
    names = list_tables(spark, data_dir)
    tables = {n: _t(spark, data_dir, n) for n in names
              if R.re.match(R.like_to_regex(TABLE_PATTERN), n, R.re.IGNORECASE)}
    return R.union_by_pattern(tables, TABLE_PATTERN, exclude=["job_history"])


def run_generate_series(spark, data_dir):
    """1..n, where n is the most files any ingestion run uploaded."""
    runs = _t(spark, data_dir, "ingest_runs")
    n = runs.agg(F.max("files_uploaded")).first()[0]
    return R.generate_series(spark, n)


def run_date_spine(spark, data_dir):
    """Every day from the first scrape date up to, not including, the last."""
    h = _t(spark, data_dir, "job_history")
    bounds = h.agg(F.min(F.to_date("scraped_at")).alias("s"), F.max(F.to_date("scraped_at")).alias("e"))
    return bounds.where(F.col("s").isNotNull()).select(R.date_spine_between(F.col("s"), F.col("e")))


# ------------------------------------------------- reference SQL (DuckDB)

SELECT_STAR_SQL = """
SELECT job_posting_sk AS posting_key, job_uid AS h_job_uid, job_id AS h_job_id,
  employer_name AS h_employer_name, job_title AS h_job_title, job_publisher AS h_job_publisher,
  job_city AS h_job_city, job_state AS h_job_state, job_country AS h_job_country,
  min_salary AS h_min_salary, max_salary AS h_max_salary, salary_range AS h_salary_range,
  salary_period AS h_salary_period, job_posted_at AS h_job_posted_at,
  employment_type AS h_employment_type, is_remote AS h_is_remote, scraped_at AS h_scraped_at,
  search_term AS h_search_term, job_latitude AS h_job_latitude, job_longitude AS h_job_longitude
FROM job_history
"""

BLANK_TO_NULL_SQL = """
SELECT nullif(job_posting_sk, '') AS job_posting_sk, nullif(job_uid, '') AS job_uid,
  nullif(job_id, '') AS job_id, nullif(employer_name, '') AS employer_name,
  nullif(job_title, '') AS job_title, nullif(job_publisher, '') AS job_publisher,
  nullif(job_city, '') AS job_city, nullif(job_state, '') AS job_state,
  nullif(job_country, '') AS job_country, nullif(job_description, '') AS job_description,
  min_salary, max_salary, nullif(salary_range, '') AS salary_range,
  nullif(salary_period, '') AS salary_period, job_posted_at,
  nullif(employment_type, '') AS employment_type, is_remote,
  nullif(job_apply_link, '') AS job_apply_link, scraped_at, nullif(search_term, '') AS search_term,
  job_latitude, job_longitude
FROM job_history
"""

NULL_SAFE_MEASURES_SQL = """
SELECT job_posting_sk, scraped_at,
  coalesce(min_salary, 0) + coalesce(max_salary, 0) AS salary_sum,
  coalesce(max_salary, 0) - coalesce(min_salary, 0) AS salary_spread,
  CASE WHEN min_salary IS NULL OR max_salary IS NULL OR min_salary = 0 THEN NULL
       ELSE max_salary::DOUBLE / min_salary::DOUBLE END AS salary_ratio
FROM job_history
"""

SALARY_HISTOGRAM_SQL = """
SELECT CASE WHEN min_salary < 50000 THEN 0 WHEN min_salary >= 250000 THEN 9
            ELSE 1 + floor((min_salary - 50000) * 8 / 200000)::INTEGER END::INTEGER AS bucket,
       count(*)::BIGINT AS row_count
FROM job_history WHERE salary_period = 'YEAR' AND min_salary IS NOT NULL GROUP BY 1 ORDER BY 1
"""

URL_BREAKDOWN_SQL = """
WITH l AS (SELECT DISTINCT job_apply_link AS u FROM job_history WHERE job_apply_link IS NOT NULL),
p AS (SELECT u, replace(replace(u, 'http://', ''), 'https://', '') AS s FROM l)
SELECT u AS job_apply_link,
  split_part(split_part(replace(replace(replace(u, 'android-app://', ''), 'http://', ''), 'https://', ''),
                        '/', 1), '?', 1) AS host,
  split_part(right(s, (length(s) - CASE WHEN instr(s, '/') > 0 THEN instr(s, '/')
                                       WHEN instr(s, '?') > 0 THEN instr(s, '?') - 1
                                       ELSE -1 END)::BIGINT), '?', 1) AS path,
  nullif(split_part(split_part(u, 'utm_source=', 2), '&', 1), '') AS utm_source,
  nullif(split_part(split_part(u, 'ref=', 2), '&', 1), '') AS ref
FROM p
"""

GEO_DISTANCE_SQL = """
SELECT job_posting_sk, job_latitude, job_longitude,
  2 * 3961 * asin(sqrt(pow(sin((radians(39.5) - radians(job_latitude)) / 2), 2)
    + cos(radians(job_latitude)) * cos(radians(39.5))
      * pow(sin((radians(-98.35) - radians(job_longitude)) / 2), 2))) AS distance_mi,
  2 * 3961 * asin(sqrt(pow(sin((radians(39.5) - radians(job_latitude)) / 2), 2)
    + cos(radians(job_latitude)) * cos(radians(39.5))
      * pow(sin((radians(-98.35) - radians(job_longitude)) / 2), 2))) * 1.60934 AS distance_km
FROM (SELECT DISTINCT job_posting_sk, job_latitude, job_longitude FROM job_history
      WHERE job_latitude IS NOT NULL AND job_longitude IS NOT NULL)
"""

PIVOT_VALUES_SQL = """
SELECT search_term,
  sum(CASE WHEN employment_type = 'FULLTIME' THEN 1 ELSE 0 END)::BIGINT AS FULLTIME,
  sum(CASE WHEN employment_type = 'CONTRACTOR' THEN 1 ELSE 0 END)::BIGINT AS CONTRACTOR,
  sum(CASE WHEN employment_type = 'PARTTIME' THEN 1 ELSE 0 END)::BIGINT AS PARTTIME,
  sum(CASE WHEN employment_type = 'INTERN' THEN 1 ELSE 0 END)::BIGINT AS INTERN
FROM job_history GROUP BY 1
"""

UNPIVOT_COLUMNS_SQL = """
SELECT run_id, 'dag_run_name' AS field_name, dag_run_name AS value FROM ingest_runs
UNION ALL SELECT run_id, 'state', state FROM ingest_runs
UNION ALL SELECT run_id, 'files_uploaded', CAST(files_uploaded AS VARCHAR) FROM ingest_runs
"""

TOP_VALUES_SQL = """
SELECT job_publisher AS value, count(*)::BIGINT AS row_count FROM job_history
GROUP BY 1 ORDER BY row_count DESC, value ASC NULLS FIRST LIMIT 5
"""

UNION_RELATIONS_SQL = """
SELECT file_name, source_ingest_timestamp, load_timestamp, raw_data, NULL::BIGINT AS response_id,
  NULL::BIGINT AS run_id, NULL::VARCHAR AS search_query, NULL::INTEGER AS status,
  NULL::INTEGER AS attempt, NULL::TIMESTAMPTZ AS fetched_at, NULL::VARCHAR AS body,
  'raw_jobs' AS source_relation FROM raw_jobs
UNION ALL
SELECT NULL, NULL, NULL, NULL, response_id, run_id, search_query, status, attempt, fetched_at, body,
  'job_responses' FROM job_responses
"""

UNION_BY_PATTERN_SQL = """
SELECT *, 'job_responses' AS source_relation FROM job_responses
"""

GENERATE_SERIES_SQL = """
SELECT generate_series AS generated_number FROM generate_series(1, (SELECT max(files_uploaded) FROM ingest_runs))
"""

DATE_SPINE_SQL = """
WITH b AS (SELECT min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS s, max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS e FROM job_history)
SELECT CAST(d AS DATE) AS date_day FROM b, unnest(generate_series(b.s, b.e - 1, INTERVAL 1 DAY)) AS t(d)
WHERE b.s < b.e
"""
