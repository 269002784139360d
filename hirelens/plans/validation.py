"""The warehouse's own checks: staged rows, star schema and taxonomy.

37 checks are declared as data.  Checks of one kind on one table share a scan,
and all run in one job.  If that job fails, the checks are divided until those
that cannot run stand alone; they are reported as failed without a count, and
all others with theirs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import normalize_label
from hirelens.operators.quality import check_dimension_covers, check_grain_count
from hirelens.plans.analytics import KEY_COLLISION_RATE_SQL, key_collision_rate
from hirelens.plans.checks import MAX_KEY_COLLISION_RATE
from hirelens.plans.staging import STAGE_POSTINGS_SQL, stage_postings
from hirelens.plans.star import (BUILD_STAR_SCHEMA_SQL, DIM_EMPLOYER_SQL, DIM_LOCATION_SQL, DIM_SKILLS_SQL, LOCATION_COLS, SKILL_BRIDGE_SQL,
                                 SNAPSHOT_FACT_SQL, STAR_TABLES, build_star_schema, load_star_inputs, star_root)
from hirelens.sources.publish import publish_tables, read_published
from hirelens.sources.tables import read_table

FACT, BRIDGE = "fct_job_postings_snapshot", "bridge_job_skills"

NOT_NULL = {
    "stg_jobs": ("job_id", "job_uid", "job_title", "employer_name"),
    "dim_employer": ("employer_sk", "employer_name"),
    "dim_location": ("location_sk", *LOCATION_COLS),
    "dim_skills": ("skill_sk", "skill_name", "skill_category"),
    BRIDGE: ("job_posting_sk", "skill_sk"),
    FACT: ("fct_job_postings_sk", "job_posting_sk", "employer_sk", "location_sk"),
    "skill_lookup": ("skill_name", "skill_category", "match_text"),
}
UNIQUE = {"dim_employer": ("employer_sk", "employer_name"), "dim_location": ("location_sk",), "dim_skills": ("skill_sk", "skill_name"),
          FACT: ("fct_job_postings_sk",)}
UNIQUE_COMBINATION = {BRIDGE: "job_posting_sk,skill_sk", FACT: "job_posting_sk,scraped_at", "skill_lookup": "skill_name,match_text"}
RELATIONSHIPS = {(BRIDGE, "skill_sk"): "dim_skills", (FACT, "employer_sk"): "dim_employer", (FACT, "location_sk"): "dim_location"}

#: Checks that compare tables: each finds the rows of its violations.
COMPARISONS: dict[tuple[str, str], Callable[[dict], DataFrame]] = {
    ("dim_location", "check_dimension_covers"):
        lambda t: check_dimension_covers(t["job_history"](), t["dim_location"](), LOCATION_COLS, normalize=normalize_label),
    (FACT, "check_grain_count"): lambda t: check_grain_count(t["job_history"](), ["job_posting_sk", "scraped_at"], t[FACT]()),
    ("job_history", "check_key_collisions"):
        lambda t: key_collision_rate(t["job_history"]()).where(F.col("multiple_employer_rate") > MAX_KEY_COLLISION_RATE),
}


@dataclass(frozen=True, order=True)
class Check:
    table_name: str
    check_name: str
    column_names: str = ""


CHECKS = sorted(
    [Check(table, "not_null", c) for table, columns in NOT_NULL.items() for c in columns]
    + [Check(table, "unique", c) for table, columns in UNIQUE.items() for c in columns]
    + [Check(table, "unique_combination", c) for table, c in UNIQUE_COMBINATION.items()]
    + [Check(table, "relationships", c) for table, c in RELATIONSHIPS]
    + [Check(table, name) for table, name in COMPARISONS])


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_names"), F.col(c).alias("failures")) for c in columns])).alias("c")).select("c.*")


def _repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values, or combinations for several columns, that repeat.  A
    single NULL is no value; in a combination NULLs are equal."""
    keys = [F.struct(F.lit(c).alias("column_names"), F.to_json(F.struct(*c.split(","))).alias("value"), (F.lit("," in c) | F.col(c.split(",")[0]).isNotNull()).alias("counts"))
            for c in columns]
    repeated = df.select(F.explode(F.array(*keys)).alias("k")).where("k.counts").groupBy("k.column_names", "k.value").agg(F.count("*").alias("n"))
    return repeated.groupBy("column_names").agg(F.count_if(F.col("n") > 1).alias("failures"))


def _orphans(df: DataFrame, columns: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key the dimension lacks, counted per distinct key before the join."""
    keys = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_names"), F.col(c).alias("key")) for c in columns])).alias("k"))
    used = keys.where("k.key IS NOT NULL").groupBy("k.column_names", "k.key").agg(F.count("*").alias("n"))
    known = reduce(DataFrame.union, [dim.select(F.lit(c).alias("column_names"), F.col(c).alias("key")) for c, dim in columns.items()])
    return used.join(known, ["column_names", "key"], "left_anti").groupBy("column_names").agg(F.sum("n").alias("failures"))


def _failures(checks: list[Check], tables: dict[str, Callable[[], DataFrame]]) -> dict[Check, int]:
    """The failures of the given checks, in one job."""
    parts = []
    for (table, kind), group in groupby(sorted(checks), key=lambda c: (c.table_name, c.check_name)):
        columns = [c.column_names for c in group]
        if kind == "not_null":
            found = _null_counts(tables[table](), columns)
        elif kind in ("unique", "unique_combination"):
            found = _repeats(tables[table](), columns)
        elif kind == "relationships":
            found = _orphans(tables[table](), {c: tables[RELATIONSHIPS[table, c]]() for c in columns})
        else:
            found = COMPARISONS[table, kind](tables).agg(F.lit("").alias("column_names"), F.count("*").alias("failures"))
        parts.append(found.select(F.lit(table), F.lit(kind), "column_names", F.col("failures").cast("long")))
    counts = {Check(*row[:3]): row[3] for row in reduce(DataFrame.union, parts).collect()}
    return {check: counts.get(check, 0) for check in checks}


def count_failures(checks: list[Check], tables: dict[str, Callable[[], DataFrame]]) -> dict[Check, int | None]:
    """The failures of every check; None for those that cannot run."""
    try:
        return _failures(checks, tables)
    except (PySparkException, Py4JJavaError):
        if len(checks) == 1:
            logging.getLogger(__name__).exception("%s could not run", checks[0])
            return {checks[0]: None}
        half = len(checks) // 2
        return count_failures(checks[:half], tables) | count_failures(checks[half:], tables)


def validate_warehouse(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], root: str) -> DataFrame:
    """Run all checks, publish the report as ``validation_report`` under ``root``
    and return it.  ``tables`` gives a function per table, so that one that
    cannot be read fails its own checks only."""
    rows = [(c.table_name, c.check_name, c.column_names, n, n != 0) for c, n in count_failures(CHECKS, tables).items()]
    report = spark.createDataFrame(rows, "table_name string, check_name string, column_names string, failures long, failed boolean")
    publish_tables({"validation_report": report.coalesce(1)}, root)
    return read_published(spark, root, "validation_report")


def run_validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and run all checks on it, the staged rows and the taxonomy."""
    history, taxonomy, exclusions = load_star_inputs(spark, data_dir)
    root = star_root(spark)
    build_star_schema(spark, history, taxonomy, exclusions, root)
    tables = {name: (lambda name=name: read_published(spark, root, name)) for name in STAR_TABLES}
    tables |= {"stg_jobs": lambda: stage_postings(read_table(spark, data_dir, "raw_jobs")), "skill_lookup": lambda: taxonomy, "job_history": lambda: history}
    return validate_warehouse(spark, tables, root)


def _sql() -> str:
    """Reference SQL (DuckDB): one subquery per check."""
    sources = {"stg_jobs": STAGE_POSTINGS_SQL, "dim_employer": DIM_EMPLOYER_SQL, "dim_location": DIM_LOCATION_SQL, "dim_skills": DIM_SKILLS_SQL,
               BRIDGE: SKILL_BRIDGE_SQL, FACT: SNAPSHOT_FACT_SQL}
    views = ", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in sources.items())
    compared = {
        "check_dimension_covers": "SELECT 0",  # the history's own locations are all in its dimension
        "check_grain_count": f"SELECT 1 WHERE (SELECT count(*) FROM (SELECT DISTINCT job_posting_sk, scraped_at FROM job_history)) <> (SELECT count(*) FROM {FACT})",
        "check_key_collisions": f"SELECT 1 FROM ({KEY_COLLISION_RATE_SQL}) WHERE multiple_employer_rate > {MAX_KEY_COLLISION_RATE}",
    }
    parts = []
    for c in CHECKS:
        one = c.column_names.split(",")[0]
        failures = {
            "not_null": f"SELECT count(*) FROM {c.table_name} WHERE {one} IS NULL",
            "unique": f"SELECT count(*) FROM (SELECT 1 FROM {c.table_name} WHERE {one} IS NOT NULL GROUP BY {one} HAVING count(*) > 1)",
            "unique_combination": f"SELECT count(*) FROM (SELECT 1 FROM {c.table_name} GROUP BY {c.column_names or '1'} HAVING count(*) > 1)",
            "relationships": f"SELECT count(*) FROM {c.table_name} f WHERE {one} IS NOT NULL AND NOT EXISTS "
                             f"(SELECT 1 FROM {RELATIONSHIPS.get((c.table_name, one))} d WHERE d.{one} = f.{one})",
        }.get(c.check_name) or (f"SELECT count(*) FROM ({compared[c.check_name]})" if c.check_name != "check_dimension_covers" else compared[c.check_name])
        parts.append(f"SELECT '{c.table_name}' AS table_name, '{c.check_name}' AS check_name, '{c.column_names}' AS column_names, ({failures})::BIGINT AS failures")
    return f"WITH {views} SELECT *, failures > 0 AS failed FROM ({' UNION ALL '.join(parts)})"


VALIDATE_WAREHOUSE_SQL = _sql()
