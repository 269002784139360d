"""Every cut of demand by role, skill, employer and state in one table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.labels import classify_role, normalize_label
from hirelens.functions.numeric import percent_half_up
from hirelens.plans.analytics import ROLE_SQL, _pct_sql
from hirelens.plans.star import _UNVETOED_SQL, NORM_SQL, dim_skills, load_star_inputs, posting_skills, publish, skill_bridge

ROW_CUTS = ("job_role", "employer_name", "job_state")


def demand_cube(history: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings and remote postings per cell; a cell sets any of role, skill,
    employer and state, and NULL stands for all.

    A posting is reduced to one row for each cell that its snapshots fit before
    it meets its skills (``skills(job_posting_sk, skill_name)``).  Cells are then
    plain sums of partial counts, so the cell of all postings is no hot spot.
    The share compares with the same cell without a skill, among at most as many
    rows as there are skills.
    """
    rows = history.select("job_posting_sk", classify_role("job_title").alias("job_role"), normalize_label("employer_name").alias("employer_name"),
                          normalize_label("job_state").alias("job_state"), F.coalesce("is_remote", F.lit(False)).cast("long").alias("remote"))
    cuts = [["job_posting_sk", *cut] for n in range(len(ROW_CUTS) + 1) for cut in combinations(ROW_CUTS, n)]
    fits = rows.groupingSets(cuts, "job_posting_sk", *ROW_CUTS).agg(F.max("remote").alias("remote"))
    named = skills.groupBy("job_posting_sk").agg(F.collect_set("skill_name").alias("skills"))
    any_skill = F.array(F.lit(None).cast("string"))
    cells = (fits.join(named, "job_posting_sk", "left")
             .select(*ROW_CUTS, "remote", F.explode(F.concat(any_skill, F.coalesce("skills", F.array().cast("array<string>")))).alias("skill_name"))
             .groupBy("job_role", "skill_name", "employer_name", "job_state")
             .agg(F.count("*").alias("postings"), F.sum("remote").alias("remote_postings")))
    whole = F.max(F.when(F.col("skill_name").isNull(), F.col("postings"))).over(Window.partitionBy(*ROW_CUTS))
    return cells.withColumn("whole", whole).withColumn("skill_percentage", percent_half_up("postings", "whole")).drop("whole")


def run_demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cube over the whole history."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    skills = posting_skills(skill_bridge(history, taxonomy, exclusions), dim_skills(taxonomy))
    return publish(spark, "demand_cube", demand_cube(history, skills))


# Reference SQL (DuckDB).
DEMAND_CUBE_SQL = _UNVETOED_SQL + f""",
facts AS (
  SELECT job_posting_sk, {ROLE_SQL} AS job_role, {NORM_SQL.format(c='employer_name')} AS employer_name,
         {NORM_SQL.format(c='job_state')} AS job_state, is_remote FROM job_history),
tagged AS (SELECT facts.*, skill_name FROM facts JOIN kept USING (job_posting_sk) WHERE trim(skill_name, ' ') <> ''),
cells AS (
  SELECT job_role, NULL AS skill_name, employer_name, job_state, count(DISTINCT job_posting_sk) AS postings,
         count(DISTINCT job_posting_sk) FILTER (WHERE is_remote) AS remote_postings FROM facts GROUP BY CUBE (job_role, employer_name, job_state)
  UNION ALL
  SELECT job_role, skill_name, employer_name, job_state, count(DISTINCT job_posting_sk),
         count(DISTINCT job_posting_sk) FILTER (WHERE is_remote) FROM tagged GROUP BY skill_name, CUBE (job_role, employer_name, job_state))
SELECT c.job_role, c.skill_name, c.employer_name, c.job_state, c.postings, c.remote_postings,
       {_pct_sql('c.postings', 'w.postings')} AS skill_percentage
FROM cells c JOIN cells w ON w.skill_name IS NULL AND w.job_role IS NOT DISTINCT FROM c.job_role
 AND w.employer_name IS NOT DISTINCT FROM c.employer_name AND w.job_state IS NOT DISTINCT FROM c.job_state
WHERE c.postings > 0
"""
