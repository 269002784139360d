"""What each pattern of the skill taxonomy contributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.operators.matching import rule_blocks, tag_skills
from hirelens.plans.star import _MATCH_CONDITION_SQL, load_star_inputs
from hirelens.sources.tables import saved

PATTERN = ("skill_name", "match_text", "match_type")


def review_taxonomy(history: DataFrame, taxonomy: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Postings that each distinct pattern finds: in any case, as it is written,
    after its skill's exclusions, and alone, so that the skill would be lost without it.

    Each pattern becomes three numbered rules and one pass over the texts tries
    them all; only (posting, rule number) pairs are shuffled.
    """
    numbered = taxonomy.select(*PATTERN).distinct().withColumn("pattern", F.row_number().over(Window.orderBy(*PATTERN)))
    kinds = F.array(F.struct(F.lit("any_case").alias("kind"), F.lit("standard").alias("used_type")),
                    F.struct(F.lit("matched").alias("kind"), F.col("match_type").alias("used_type")),
                    F.struct(F.lit("tagged").alias("kind"), F.col("match_type").alias("used_type")))
    rules = numbered.select("*", F.explode(kinds).alias("use")).select(F.struct("pattern", "use.kind").alias("rule"), "skill_name", "match_text", "use.used_type")
    vetoes = rules.where("rule.kind = 'tagged'").select("rule", "skill_name").join(exclusions, "skill_name").select("rule", "exclusion_regex")
    found = saved(tag_skills(history, rule_blocks(rules, vetoes, skill_col="rule", type_col="used_type"), ["job_posting_sk"], "job_description", "rule")
                  .select("job_posting_sk", "rule.*"), "taxonomy_review")
    counts = found.groupBy("pattern").agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}_postings") for kind in ("any_case", "matched", "tagged")])
    sole = (found.where("kind = 'tagged'").join(numbered, "pattern").groupBy("job_posting_sk", "skill_name")
            .agg(F.count("*").alias("patterns"), F.min("pattern").alias("pattern")).where("patterns = 1")
            .groupBy("pattern").agg(F.count("*").alias("sole_postings")))
    measures = ("any_case_postings", "matched_postings", "tagged_postings", "sole_postings")
    return (numbered.join(counts, "pattern", "left").join(sole, "pattern", "left")
            .select(*PATTERN, *[F.coalesce(m, F.lit(0).cast("long")).alias(m) for m in measures]))


def run_review_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review the taxonomy by the history's descriptions."""
    return review_taxonomy(*load_star_inputs(spark, data_dir))


# Reference SQL (DuckDB).
REVIEW_TAXONOMY_SQL = f"""
WITH patterns AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT skill_name, match_text, match_type FROM skill_lookup)),
docs AS (SELECT DISTINCT job_posting_sk, job_description AS t FROM job_history WHERE job_description IS NOT NULL),
hits AS (
  SELECT id, skill_name, job_posting_sk, {_MATCH_CONDITION_SQL.format(type="'standard'")} AS any_case,
         coalesce(match_type IN ('standard', 'contextual'), false) AND {_MATCH_CONDITION_SQL.format(type="match_type")} AS matched,
         EXISTS (SELECT 1 FROM skill_exclusions e WHERE e.skill_name = patterns.skill_name AND trim(exclusion_regex, ' ') <> ''
                 AND regexp_matches(t, exclusion_regex)) AS vetoed
  FROM docs JOIN patterns ON match_text IS NOT NULL),
tagged AS (SELECT DISTINCT id, skill_name, job_posting_sk FROM hits WHERE matched AND NOT vetoed),
alone AS (SELECT min(id) AS id FROM tagged GROUP BY skill_name, job_posting_sk HAVING count(*) = 1)
SELECT skill_name, match_text, match_type,
       (SELECT count(DISTINCT job_posting_sk) FROM hits h WHERE h.id = p.id AND any_case)::BIGINT AS any_case_postings,
       (SELECT count(DISTINCT job_posting_sk) FROM hits h WHERE h.id = p.id AND matched)::BIGINT AS matched_postings,
       (SELECT count(*) FROM tagged t WHERE t.id = p.id)::BIGINT AS tagged_postings,
       (SELECT count(*) FROM alone a WHERE a.id = p.id)::BIGINT AS sole_postings
FROM patterns p
"""
