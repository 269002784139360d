"""Star schema over the posting history: dimensions, skill bridge and fact.

Dimension keys are hashes of the normalized attributes, so a dimension built
from the same history always contains the member a history row points at.
The fact therefore derives its foreign keys from the row's own attributes and
needs no join against the dimensions; ``lookup_dimension_key`` is the join
form for facts whose dimension comes from elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.keys import NULL_TOKEN, surrogate_key
from hirelens.functions.labels import normalize_label
from hirelens.operators.matching import apply_exclusions
from hirelens.operators.windows import snapshot_lifecycle
from hirelens.session import use_utc
from hirelens.sources.tables import read_table

LOCATION_COLS = ("job_city", "job_state", "job_country")
UNKNOWN = "UNKNOWN"


def dim_employer(history: DataFrame) -> DataFrame:
    """Distinct normalized employer names with their hash key."""
    names = history.select(normalize_label("employer_name").alias("employer_name")).distinct()
    return names.select(surrogate_key("employer_name").alias("employer_sk"), "employer_name")


def dim_location(history: DataFrame) -> DataFrame:
    """Distinct normalized (city, state, country) with their hash key."""
    locs = history.select(*[normalize_label(c).alias(c) for c in LOCATION_COLS]).distinct()
    return locs.select(surrogate_key(*LOCATION_COLS).alias("location_sk"), *LOCATION_COLS)


def dim_skills(taxonomy: DataFrame) -> DataFrame:
    """Distinct (skill_name, skill_category) for non-blank names; the key
    hashes the name as stored, so one skill in two categories shares it."""
    rows = (taxonomy
            .where(F.col("skill_name").isNotNull() & (F.trim("skill_name") != ""))
            .select("skill_name", "skill_category").distinct())
    return rows.select(surrogate_key("skill_name").alias("skill_sk"),
                       "skill_name", "skill_category")


def skill_bridge(history: DataFrame, taxonomy: DataFrame, exclusions: DataFrame,
                 mode: str = "search") -> DataFrame:
    """Distinct (job_posting_sk, skill_sk) over all snapshots, after exclusions.
    The key is hashed inside the matcher's single distinct."""
    return apply_exclusions(history, taxonomy, exclusions, mode=mode, skill_out="skill_sk",
                            skill_value=lambda name: surrogate_key(name))


def posting_skills(bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct (job_posting_sk, skill_name) through the skill dimension.

    The dimension is taxonomy-sized; adaptive execution broadcasts it at run
    time when its measured size is under the broadcast threshold, and keeps a
    shuffle join for a taxonomy too large for that.
    """
    names = skills.select("skill_sk", "skill_name").distinct()
    # The bridge is unique per (posting, skill key) and a key names one skill,
    # so the join needs no further distinct.
    return bridge.join(names, "skill_sk").select("job_posting_sk", "skill_name")


def lookup_dimension_key(df: DataFrame, dim: DataFrame, on: dict[str, str], key: str,
                         unknown_key=None) -> DataFrame:
    """Left join ``df`` to ``dim`` on normalized attributes; misses get the
    all-``UNKNOWN`` member's key whether or not the dimension holds it.

    ``on`` maps a column of ``df`` to the dimension column it must equal
    after normalization.  Adaptive execution turns this into a broadcast
    join at run time when the dimension is small.
    """
    dim_cols = list(on.values())
    if unknown_key is None:
        unknown_key = surrogate_key(*[F.lit(UNKNOWN) for _ in dim_cols])
    d = dim.select(*[F.col(c).alias(f"_d_{c}") for c in dim_cols], F.col(key).alias("_d_key"))
    left = df.select("*", *[normalize_label(src).alias(f"_n_{dst}") for src, dst in on.items()])
    cond = None
    for dst in dim_cols:
        c = left[f"_n_{dst}"] == d[f"_d_{dst}"]
        cond = c if cond is None else (cond & c)
    joined = left.join(d, cond, "left")
    return (joined.withColumn(key, F.coalesce(F.col("_d_key"), unknown_key))
            .drop(*[f"_n_{c}" for c in dim_cols], *[f"_d_{c}" for c in dim_cols], "_d_key"))


def snapshot_fact(history: DataFrame) -> DataFrame:
    """One row per history row: row key, employer and location keys,
    posting attributes and lifecycle.

    The foreign keys are the dimension keys of the row's own normalized
    attributes (the dimensions are built from this history, so every member
    exists); this saves two shuffles of the whole history.
    """
    ts_type = {"scraped_at": history.schema["scraped_at"].dataType}
    fact = history.select(
        surrogate_key("job_posting_sk", "scraped_at", types=ts_type).alias("fct_job_postings_sk"),
        "job_posting_sk", "scraped_at",
        surrogate_key(normalize_label("employer_name")).alias("employer_sk"),
        surrogate_key(*[normalize_label(c) for c in LOCATION_COLS]).alias("location_sk"),
        "job_title", "employment_type", F.col("is_remote").alias("remote_flag"),
        "min_salary", "max_salary", "salary_range", "salary_period", "job_posted_at",
        "job_apply_link", "job_publisher")
    return snapshot_lifecycle(fact)


def load_star_inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (read_table(spark, data_dir, "job_history"),
            read_table(spark, data_dir, "skill_lookup"),
            read_table(spark, data_dir, "skill_exclusions"))


def star_root(spark: SparkSession) -> str:
    """The folder the star tables are published under (one per workspace,
    so every run replaces the previous version)."""
    from hirelens.session import workspace_root
    return f"{workspace_root(spark)}/star"


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the current version of table ``name`` and return it."""
    from hirelens.sources.publish import publish_tables, read_published
    root = star_root(spark)
    publish_tables({name: df}, root)
    return read_published(spark, root, name)


def run_dim_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the employer dimension."""
    history, _, _ = load_star_inputs(spark, data_dir)
    return publish(spark, "dim_employer", dim_employer(history))


def run_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the location dimension."""
    history, _, _ = load_star_inputs(spark, data_dir)
    return publish(spark, "dim_location", dim_location(history))


def run_dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the skill dimension."""
    _, taxonomy, _ = load_star_inputs(spark, data_dir)
    return publish(spark, "dim_skills", dim_skills(taxonomy))


def run_skill_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the posting-to-skill bridge."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    return publish(spark, "bridge_job_skills", skill_bridge(history, taxonomy, exclusions))


def run_lookup_dimension_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row with its location key (unknown member on a miss)."""
    history, _, _ = load_star_inputs(spark, data_dir)
    keyed = lookup_dimension_key(history, dim_location(history),
                                 {c: c for c in LOCATION_COLS}, "location_sk")
    return keyed.select("job_posting_sk", "scraped_at", "location_sk")


def run_snapshot_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the snapshot fact."""
    history, _, _ = load_star_inputs(spark, data_dir)
    return publish(spark, "fct_job_postings_snapshot", snapshot_fact(history))


def run_snapshot_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row with its posting's first/last seen dates and active flag."""
    history, _, _ = load_star_inputs(spark, data_dir)
    return snapshot_lifecycle(history.select("job_posting_sk", "scraped_at"))


# ------------------------------------------------- reference SQL (DuckDB)

# norm(x) and H(...) in DuckDB.  DuckDB upper-cases 'ß' to 'ẞ' where Spark
# gives 'SS', so the reference folds it first.
NORM_SQL = "trim(upper(replace(coalesce({c}, 'Unknown'), 'ß', 'ss')), ' ')"
NULL_TOKEN_SQL = f"'{NULL_TOKEN}'"


def key_sql(*exprs: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(
        f"coalesce(CAST({e} AS VARCHAR), {NULL_TOKEN_SQL})" for e in exprs) + "))"


DIM_EMPLOYER_SQL = f"""
SELECT {key_sql('employer_name')} AS employer_sk, employer_name
FROM (SELECT DISTINCT {NORM_SQL.format(c='employer_name')} AS employer_name FROM job_history)
"""

DIM_LOCATION_SQL = f"""
SELECT {key_sql('job_city', 'job_state', 'job_country')} AS location_sk, job_city, job_state, job_country
FROM (SELECT DISTINCT {NORM_SQL.format(c='job_city')} AS job_city,
                      {NORM_SQL.format(c='job_state')} AS job_state,
                      {NORM_SQL.format(c='job_country')} AS job_country FROM job_history)
"""

DIM_SKILLS_SQL = f"""
SELECT {key_sql('skill_name')} AS skill_sk, skill_name, skill_category
FROM (SELECT DISTINCT skill_name, skill_category FROM skill_lookup
      WHERE skill_name IS NOT NULL AND trim(skill_name, ' ') <> '')
"""

# Whether text t holds match_text; RE2 has no lookbehind, so the word boundary
# consumes the neighbouring character instead.
_MATCH_CONDITION_SQL = """
    CASE WHEN {type} = 'standard'
         THEN regexp_matches(lower(t),
                '(?s)(^|[^A-Za-z0-9_])(' || lower(match_text) || ')([^A-Za-z0-9_]|$)')
         ELSE regexp_matches(t,
                '(?s)(^|[^A-Za-z0-9_])(' || match_text || ')([^A-Za-z0-9_]|$)') END"""

# Matches per history text before exclusions.
_MATCHES_SQL = f"""
WITH tax AS (
  SELECT DISTINCT skill_name, match_text, match_type FROM skill_lookup
  WHERE match_text IS NOT NULL AND match_type IN ('standard', 'contextual')),
docs AS (
  SELECT DISTINCT job_posting_sk, job_description AS t FROM job_history
  WHERE job_description IS NOT NULL),
m AS (
  SELECT DISTINCT d.job_posting_sk, d.t, tax.skill_name FROM docs d JOIN tax ON {_MATCH_CONDITION_SQL.format(type="match_type")})
"""

MATCH_TAXONOMY_SQL = _MATCHES_SQL + """
SELECT DISTINCT job_posting_sk, skill_name FROM m
"""

_UNVETOED_SQL = _MATCHES_SQL + """,
ex AS (SELECT skill_name, exclusion_regex FROM skill_exclusions
       WHERE exclusion_regex IS NOT NULL AND trim(exclusion_regex, ' ') <> ''),
kept AS (
  SELECT DISTINCT job_posting_sk, skill_name FROM m
  WHERE NOT EXISTS (SELECT 1 FROM ex WHERE ex.skill_name = m.skill_name
                    AND regexp_matches(m.t, ex.exclusion_regex)))
"""

APPLY_EXCLUSIONS_SQL = _UNVETOED_SQL + """
SELECT job_posting_sk, skill_name FROM kept
"""

SKILL_BRIDGE_SQL = _UNVETOED_SQL + f"""
SELECT DISTINCT job_posting_sk, {key_sql('skill_name')} AS skill_sk FROM kept
"""

LOOKUP_DIMENSION_KEY_SQL = f"""
WITH dim AS ({DIM_LOCATION_SQL})
SELECT h.job_posting_sk, h.scraped_at,
       coalesce(dim.location_sk, {key_sql("'UNKNOWN'", "'UNKNOWN'", "'UNKNOWN'")}) AS location_sk
FROM job_history h LEFT JOIN dim
  ON dim.job_city = {NORM_SQL.format(c='h.job_city')}
 AND dim.job_state = {NORM_SQL.format(c='h.job_state')}
 AND dim.job_country = {NORM_SQL.format(c='h.job_country')}
"""

SNAPSHOT_LIFECYCLE_SQL = """
SELECT job_posting_sk, scraped_at,
       min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY job_posting_sk) AS first_seen_date,
       max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY job_posting_sk) AS last_seen_date,
       coalesce(scraped_at = max(scraped_at) OVER (PARTITION BY job_posting_sk), false) AS is_active
FROM job_history
"""

SNAPSHOT_FACT_SQL = f"""
SELECT {key_sql('job_posting_sk', "strftime(scraped_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')")} AS fct_job_postings_sk,
       job_posting_sk, scraped_at,
       {key_sql(NORM_SQL.format(c='employer_name'))} AS employer_sk,
       {key_sql(NORM_SQL.format(c='job_city'), NORM_SQL.format(c='job_state'),
                NORM_SQL.format(c='job_country'))} AS location_sk,
       job_title, employment_type, is_remote AS remote_flag, min_salary, max_salary,
       salary_range, salary_period, job_posted_at, job_apply_link, job_publisher,
       min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY job_posting_sk) AS first_seen_date,
       max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY job_posting_sk) AS last_seen_date,
       coalesce(scraped_at = max(scraped_at) OVER (PARTITION BY job_posting_sk), false) AS is_active
FROM job_history
"""


def run_match_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (posting, skill) matches in descriptions before exclusions."""
    from hirelens.operators.matching import match_taxonomy
    history, taxonomy, _ = load_star_inputs(spark, data_dir)
    return match_taxonomy(history, taxonomy)


def run_apply_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (posting, skill) matches after exclusion vetoes."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    return apply_exclusions(history, taxonomy, exclusions)


def run_normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw employer name with its normalized label."""
    history, _, _ = load_star_inputs(spark, data_dir)
    return history.select("employer_name").distinct().select(
        "employer_name", normalize_label("employer_name").alias("employer_name_norm"))


def run_add_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting key with the key the legacy NULL-as-empty form gives."""
    from hirelens.functions.keys import legacy_surrogate_key
    history, _, _ = load_star_inputs(spark, data_dir)
    return (history.select("job_posting_sk", "job_uid", "employer_name").distinct()
            .withColumn("legacy_key", legacy_surrogate_key("job_uid", "employer_name")))


def run_combine_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skill's exclusion patterns combined into one sorted alternation."""
    from hirelens.operators.matching import combine_patterns
    _, _, exclusions = load_star_inputs(spark, data_dir)
    return combine_patterns(exclusions, "skill_name", "exclusion_regex")


NORMALIZE_LABELS_SQL = f"""
SELECT employer_name, {NORM_SQL.format(c='employer_name')} AS employer_name_norm
FROM (SELECT DISTINCT employer_name FROM job_history)
"""

ADD_SURROGATE_KEY_SQL = """
SELECT job_posting_sk, job_uid, employer_name,
       md5(concat_ws('-', coalesce(job_uid, ''), coalesce(employer_name, ''))) AS legacy_key
FROM (SELECT DISTINCT job_posting_sk, job_uid, employer_name FROM job_history)
"""

COMBINE_PATTERNS_SQL = """
SELECT skill_name, string_agg('(' || exclusion_regex || ')', '|' ORDER BY exclusion_regex)
       AS combined_exclusion_regex
FROM skill_exclusions WHERE exclusion_regex IS NOT NULL AND trim(exclusion_regex, ' ') <> ''
GROUP BY skill_name
"""


STAR_TABLES = ("dim_employer", "dim_location", "dim_skills", "bridge_job_skills",
               "fct_job_postings_snapshot")


def star_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Integrity checks of a published star schema (violations per check)."""
    from hirelens.operators import quality as Q
    e, loc, sk = tables["dim_employer"], tables["dim_location"], tables["dim_skills"]
    bridge, fact = tables["bridge_job_skills"], tables["fct_job_postings_snapshot"]
    return {
        "dim_employer_key_unique": Q.check_unique(e, "employer_sk"),
        "dim_employer_key_not_null": Q.check_not_null(e, "employer_sk"),
        "dim_employer_name_unique": Q.check_unique(e, "employer_name"),
        "dim_employer_name_not_null": Q.check_not_null(e, "employer_name"),
        "dim_location_key_unique": Q.check_unique(loc, "location_sk"),
        "dim_location_key_not_null": Q.check_not_null(loc, "location_sk"),
        "dim_skills_key_unique": Q.check_unique(sk, "skill_sk"),
        "dim_skills_name_unique": Q.check_unique(sk, "skill_name"),
        "dim_skills_key_not_null": Q.check_not_null(sk, "skill_sk"),
        "dim_skills_name_not_null": Q.check_not_null(sk, "skill_name"),
        "dim_skills_pair_unique": Q.check_unique_combination(sk, ["skill_name", "skill_category"]),
        "fact_key_unique": Q.check_unique(fact, "fct_job_postings_sk"),
        "bridge_pair_unique": Q.check_unique_combination(bridge, ["job_posting_sk", "skill_sk"]),
        "bridge_skill_in_dim_skills": Q.check_relationships(bridge, "skill_sk", sk, "skill_sk"),
        "fact_employer_in_dim": Q.check_relationships(fact, "employer_sk", e, "employer_sk"),
        "fact_location_in_dim": Q.check_relationships(fact, "location_sk", loc, "location_sk"),
    }


def build_star_schema(spark: SparkSession, history: DataFrame, taxonomy: DataFrame,
                      exclusions: DataFrame, root: str) -> DataFrame:
    """Publish the five star tables under ``root`` (each fully replaced, the
    previous version readable until the switch), check their integrity, and
    return (table_name, row_count) per published table.

    The integrity report is published too, as ``star_checks``; failing checks
    are reported there rather than blocking publication.
    """
    from hirelens.plans.checks import quality_report
    from hirelens.sources.publish import publish_tables, read_published
    tables = {
        "dim_employer": dim_employer(history),
        "dim_location": dim_location(history),
        "dim_skills": dim_skills(taxonomy),
        "bridge_job_skills": skill_bridge(history, taxonomy, exclusions),
        "fct_job_postings_snapshot": snapshot_fact(history),
    }
    publish_tables(tables, root)
    published = {n: read_published(spark, root, n) for n in STAR_TABLES}
    publish_tables({"star_checks": quality_report(star_checks(published)).coalesce(1)}, root)
    counts = None
    for name in STAR_TABLES:
        part = published[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five star tables and return their row counts."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    return build_star_schema(spark, history, taxonomy, exclusions, star_root(spark))


BUILD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_employer' AS table_name, count(*)::BIGINT AS row_count FROM ({DIM_EMPLOYER_SQL})
UNION ALL SELECT 'dim_location', count(*)::BIGINT FROM ({DIM_LOCATION_SQL})
UNION ALL SELECT 'dim_skills', count(*)::BIGINT FROM ({DIM_SKILLS_SQL})
UNION ALL SELECT 'bridge_job_skills', count(*)::BIGINT FROM ({SKILL_BRIDGE_SQL})
UNION ALL SELECT 'fct_job_postings_snapshot', count(*)::BIGINT FROM job_history
"""
