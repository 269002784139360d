"""A catalog of postings: one row each, to search and to apply from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import classify_role, normalize_label
from hirelens.operators.windows import deduplicate
from hirelens.plans.analytics import ROLE_SQL
from hirelens.plans.star import _UNVETOED_SQL, NORM_SQL, dim_skills, load_star_inputs, posting_skills, publish, skill_bridge
from hirelens.plans.versions import VERSIONED_FIELDS

CATALOG_COLUMNS = ("job_posting_sk", "job_title", "job_role", "employer_name", "job_city", "job_state", "job_country", "job_description",
                   "min_salary", "max_salary", "salary_period", "employment_type", "is_remote", "first_seen_date", "last_seen_date",
                   "publishers", "apply_links", "skills")


def latest_state(history: DataFrame) -> DataFrame:
    """Each posting's fields at its last scrape: those of its last version.

    Every map task keeps one row per posting, so old texts are not shuffled."""
    return deduplicate(history.select("job_posting_sk", "scraped_at", "job_publisher", *VERSIONED_FIELDS), ["job_posting_sk"],
                       [F.desc_nulls_last("scraped_at"), F.desc_nulls_first("job_publisher"), *map(F.asc_nulls_first, VERSIONED_FIELDS)]) \
        .select("job_posting_sk", *VERSIONED_FIELDS)


def posting_catalog(history: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per posting: its latest state, the days it was seen, the boards
    and links to apply through, and its skills of ``skills(job_posting_sk,
    skill_name)``.  Lists are sorted, without repeats, and empty if there is nothing."""
    seen = history.groupBy("job_posting_sk").agg(
        F.min(normalize_label("employer_name")).alias("employer_name"),
        F.to_date(F.min("scraped_at")).alias("first_seen_date"), F.to_date(F.max("scraped_at")).alias("last_seen_date"),
        F.sort_array(F.collect_set("job_publisher")).alias("publishers"), F.sort_array(F.collect_set("job_apply_link")).alias("apply_links"))
    tagged = skills.groupBy("job_posting_sk").agg(F.sort_array(F.collect_set("skill_name")).alias("skills"))
    return (latest_state(history).join(seen, "job_posting_sk").join(tagged, "job_posting_sk", "left")
            .withColumn("job_role", classify_role("job_title"))
            .withColumn("skills", F.coalesce("skills", F.array().cast("array<string>"))).select(*CATALOG_COLUMNS))


def run_posting_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalog of the history's postings."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    skills = posting_skills(skill_bridge(history, taxonomy, exclusions), dim_skills(taxonomy))
    return publish(spark, "posting_catalog", posting_catalog(history, skills))


_STATE = ", ".join(VERSIONED_FIELDS)

# Reference SQL (DuckDB).
POSTING_CATALOG_SQL = _UNVETOED_SQL + f""",
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY job_posting_sk ORDER BY scraped_at DESC, job_publisher DESC NULLS FIRST,
                               {", ".join(c + " ASC NULLS FIRST" for c in VERSIONED_FIELDS)}) AS r FROM job_history) WHERE r = 1),
tags AS (SELECT job_posting_sk, list_sort(list(DISTINCT skill_name)) AS skills FROM kept
         WHERE trim(skill_name, ' ') <> '' GROUP BY job_posting_sk),
seen AS (
  SELECT job_posting_sk, min({NORM_SQL.format(c='employer_name')}) AS employer_name,
         min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS first_seen_date, max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS last_seen_date,
         coalesce(list_sort(list(DISTINCT job_publisher) FILTER (WHERE job_publisher IS NOT NULL)), []) AS publishers,
         coalesce(list_sort(list(DISTINCT job_apply_link) FILTER (WHERE job_apply_link IS NOT NULL)), []) AS apply_links
  FROM job_history GROUP BY job_posting_sk)
SELECT job_posting_sk, job_title, {ROLE_SQL} AS job_role, seen.employer_name, job_city, job_state, job_country, job_description,
       min_salary, max_salary, salary_period, employment_type, is_remote, first_seen_date, last_seen_date, publishers, apply_links,
       coalesce(skills, []) AS skills
FROM (SELECT job_posting_sk, {_STATE} FROM latest) JOIN seen USING (job_posting_sk) LEFT JOIN tags USING (job_posting_sk)
"""
