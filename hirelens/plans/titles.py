"""Job titles outside the tracked roles, and the roles that they resemble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import OTHER_ROLE, classify_role
from hirelens.plans.analytics import ROLE_COLUMNS, ROLE_FLAGS, ROLE_SQL, posting_role_profile
from hirelens.plans.star import _UNVETOED_SQL, dim_skills, load_star_inputs, posting_skills, skill_bridge
from hirelens.sources.tables import saved


def untracked_titles(history: DataFrame, skills: DataFrame) -> DataFrame:
    """Lower-cased titles without a tracked role: their postings, and the cosine
    between the title's shares of skills and each role's (0 without skills).

    ``skills(job_posting_sk, skill_name)`` is read twice.  Shares of one title have one
    divisor, which the cosine cancels, so counts serve as well.  Titles meet the
    roles by skill: one small row per skill, never title by title.
    """
    titles = (history.where(F.col("job_title").isNotNull() & (classify_role("job_title") == OTHER_ROLE))
              .select(F.lower("job_title").alias("title"), "job_posting_sk").distinct())
    roles = (posting_role_profile(history).join(skills, "job_posting_sk").groupBy("skill_name")
             .agg(*[F.sum(flag).cast("double").alias(name) for flag, name in zip(ROLE_FLAGS, ROLE_COLUMNS.values())]))
    counts = titles.join(skills, "job_posting_sk").groupBy("title", "skill_name").agg(F.count("*").cast("double").alias("n"))
    length = {name: roles.select(F.sqrt(F.sum(F.col(name) * F.col(name)))).scalar() for name in ROLE_COLUMNS.values()}
    near = (counts.join(roles, "skill_name", "left").groupBy("title")
            .agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"), *[F.sum(F.col("n") * F.col(name)).alias(name) for name in length]))
    cosine = [F.least(F.coalesce(F.try_divide(F.col(name), F.col("length") * size), F.lit(0.0)), F.lit(1.0)).alias(name) for name, size in length.items()]
    return titles.groupBy("title").agg(F.count("*").alias("postings")).join(near, "title", "left").select("title", "postings", *cosine)


def run_untracked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles in the history that the role rules miss."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    skills = saved(posting_skills(skill_bridge(history, taxonomy, exclusions), dim_skills(taxonomy)), "posting_skills")
    return untracked_titles(history, skills)


# Reference SQL (DuckDB): shares of postings per skill, then the cosine by its definition.
UNTRACKED_TITLES_SQL = _UNVETOED_SQL + f""",
member AS (
  SELECT DISTINCT job_posting_sk, lower(job_title) AS name, true AS is_title FROM job_history WHERE job_title IS NOT NULL AND {ROLE_SQL} = 'Other'
  UNION SELECT job_posting_sk, {ROLE_SQL}, false FROM job_history WHERE {ROLE_SQL} <> 'Other'),
sizes AS (SELECT name, is_title, count(*) AS postings FROM member GROUP BY ALL),
profile AS (SELECT name, is_title, skill_name, count(*) / any_value(postings) AS share
            FROM member JOIN kept USING (job_posting_sk) JOIN sizes USING (name, is_title) WHERE trim(skill_name, ' ') <> '' GROUP BY ALL),
norms AS (SELECT name, is_title, sqrt(sum(share * share)) AS norm FROM profile GROUP BY ALL),
likeness AS (
  SELECT t.name AS title, r.name AS job_role, sum(t.share * r.share) / any_value(tn.norm * rn.norm) AS cosine
  FROM profile t JOIN profile r ON t.is_title AND NOT r.is_title AND t.skill_name = r.skill_name
  JOIN norms tn ON tn.name = t.name AND tn.is_title JOIN norms rn ON rn.name = r.name AND NOT rn.is_title GROUP BY ALL)
SELECT name AS title, any_value(postings)::BIGINT AS postings,
       {", ".join(f"coalesce(max(cosine) FILTER (WHERE job_role = '{role}'), 0.0) AS {name}" for role, name in ROLE_COLUMNS.items())}
FROM sizes LEFT JOIN likeness ON title = name WHERE is_title GROUP BY name
"""
