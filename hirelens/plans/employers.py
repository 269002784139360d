"""Employers whose names are written differently.

Job boards repeat a posting's identifier but not always its employer's name:
"Acme", "ACME Labs" and "Acme Inc" can share identifiers.  Names that share one,
directly or through other names, are taken as one employer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import normalize_label
from hirelens.operators.graph import connected_components
from hirelens.plans.star import NORM_SQL
from hirelens.session import use_utc
from hirelens.sources.tables import read_table, saved


def resolve_employers(history: DataFrame) -> DataFrame:
    """Each normalized employer name with its group: the group's least name,
    its number of names and its number of job identifiers.

    All names of an identifier are linked to the least of them, so an
    identifier with many names brings no pairs.  They end in one group, so an
    identifier is counted once, for the group of its least name.  Rows without
    a name are left out; a name without identifiers is a group with none.
    """
    pairs = saved(history.where(F.col("employer_name").isNotNull())
                  .select(normalize_label("employer_name").alias("employer_name"), "job_uid").distinct(), "employer_names")
    known = pairs.where(F.col("job_uid").isNotNull())
    first = known.groupBy("job_uid").agg(F.min("employer_name").alias("first_name"))
    groups = connected_components(known.join(first, "job_uid"), "employer_name", "first_name")
    names = pairs.select("employer_name").distinct().join(groups, F.col("employer_name") == F.col("node"), "left") \
        .select("employer_name", F.coalesce("component", "employer_name").alias("canonical_name"))
    postings = (first.groupBy(F.col("first_name").alias("employer_name")).agg(F.count("*").alias("n"))
                .join(names, "employer_name").groupBy("canonical_name").agg(F.sum("n").alias("group_postings")))
    sizes = names.groupBy("canonical_name").agg(F.count("*").alias("group_names"))
    return (names.join(sizes, "canonical_name").join(postings, "canonical_name", "left")
            .select("employer_name", "canonical_name", "group_names", F.coalesce("group_postings", F.lit(0).cast("long")).alias("group_postings")))


def run_resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names of the history, grouped by shared job identifiers."""
    use_utc(spark)
    return resolve_employers(read_table(spark, data_dir, "job_history"))


# Reference SQL (DuckDB): every name's reachable names, one shared identifier at a time.
RESOLVE_EMPLOYERS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT {NORM_SQL.format(c='employer_name')} AS name, job_uid FROM job_history WHERE employer_name IS NOT NULL),
links AS (SELECT DISTINCT a.name, b.name AS other FROM pairs a JOIN pairs b USING (job_uid) WHERE a.name <> b.name),
reach AS (
  SELECT DISTINCT name, name AS other FROM pairs
  UNION SELECT reach.name, links.other FROM reach JOIN links ON links.name = reach.other),
grouped AS (SELECT name, min(other) AS canonical_name, count(*) AS group_names FROM reach GROUP BY name)
SELECT name AS employer_name, canonical_name, group_names::BIGINT AS group_names,
       (SELECT count(DISTINCT p.job_uid) FROM pairs p JOIN reach r ON r.other = p.name WHERE r.name = grouped.name)::BIGINT AS group_postings
FROM grouped
"""
