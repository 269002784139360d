"""The posting pipeline's data-quality suite and its report.

Each ``run_check_*`` applies one generic check from
``hirelens.operators.quality`` to the pipeline's tables with the parameters
the pipeline uses; ``quality_report`` scores the whole suite in one job.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.labels import normalize_label
from hirelens.operators import quality as Q
from hirelens.plans.analytics import key_collision_rate
from hirelens.plans.staging import stage_postings
from hirelens.plans.star import LOCATION_COLS, dim_location, dim_skills, skill_bridge, snapshot_fact
from hirelens.session import ensure_checkpoint_dir, new_run_dir, use_utc
from hirelens.sources.tables import read_table

MAX_KEY_COLLISION_RATE = 0.03
MAX_SALARY_BOUND = 250000
# Non-canonical employment-type spellings that must not appear.
EMPLOYMENT_TYPE_DENY_LIST = ("Full-time", "FULL_TIME", "full time")
PUBLISHER_SHARE_AT_LEAST = 0.99
RECENCY_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
RECENCY_DAYS = 2


class Tables:
    """Lazily read tables of one data set, shared by the checks of a run.

    With ``materialize_staged`` the staged postings (the parse of every raw
    JSON document) are checkpointed once, with the columns that the checks
    need, so they do not each parse the raw table again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, materialize_staged: bool = False):
        use_utc(spark)
        self.spark, self.data_dir = spark, data_dir
        self.materialize_staged = materialize_staged
        self._cache: dict = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir", "materialize_staged"):
            raise AttributeError(name)
        if name not in self._cache:
            if name == "staged":
                staged = stage_postings(self.raw_jobs)
                if self.materialize_staged:
                    ensure_checkpoint_dir(self.spark)
                    staged = staged.select("search_query", "employer_name", *LOCATION_COLS).checkpoint(eager=True)
                self._cache[name] = staged
            else:
                self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


# Row-level checks on the history: the violation predicate of each, shared by
# the single check and by the report, which counts them all in one scan.
HISTORY_ROW_PREDICATES = {
    "check_not_null": lambda: F.col("employer_name").isNull(),
    "check_accepted_range": lambda: F.col("max_salary") > F.lit(MAX_SALARY_BOUND),
    "check_expression": lambda: F.expr("min_salary <= max_salary") == F.lit(False),
    "check_not_empty_string": lambda: F.trim(F.col("job_description")) == F.lit(""),
}


def check_not_null(t: Tables) -> DataFrame:
    """History rows without an employer name."""
    return Q.check_not_null(t.job_history, "employer_name",
                            ["job_posting_sk", "job_uid", "job_id", "scraped_at"])


def check_unique(t: Tables) -> DataFrame:
    """Raw file names loaded more than once, with their counts."""
    return Q.check_unique(t.raw_jobs, "file_name")


def check_unique_combination(t: Tables) -> DataFrame:
    """Repeated (job_uid, employer_name, scraped_at) grains in the history."""
    return Q.check_unique_combination(t.job_history, ["job_uid", "employer_name", "scraped_at"])


def check_relationships(t: Tables) -> DataFrame:
    """Bridge rows whose skill key is not in the skill dimension."""
    bridge = skill_bridge(t.job_history, t.skill_lookup, t.skill_exclusions)
    return Q.check_relationships(bridge, "skill_sk", dim_skills(t.skill_lookup), "skill_sk")


def check_relationships_where(t: Tables) -> DataFrame:
    """Successful responses whose run matches no finished ingestion run."""
    out = Q.check_relationships_where(t.job_responses, "run_id", t.ingest_runs, "run_id",
                                      "status = 200", "state <> 'running'")
    return out.select("response_id", "run_id")


def check_dimension_covers(t: Tables) -> DataFrame:
    """Normalized staged locations missing from the location dimension."""
    return Q.check_dimension_covers(t.staged, dim_location(t.job_history), list(LOCATION_COLS),
                                    normalize=normalize_label)


def check_grain_count(t: Tables) -> DataFrame:
    """Fact row count against distinct (posting, scrape) pairs, when they differ."""
    return Q.check_grain_count(t.job_history, ["job_posting_sk", "scraped_at"],
                               snapshot_fact(t.job_history))


def check_key_collisions(t: Tables) -> DataFrame:
    """The key collision rate, when it exceeds the limit."""
    rate = key_collision_rate(t.job_history)
    return rate.where(F.col("multiple_employer_rate") > MAX_KEY_COLLISION_RATE)


def check_accepted_range(t: Tables) -> DataFrame:
    """History rows whose maximum salary exceeds the upper bound."""
    return Q.check_accepted_range(t.job_history, "max_salary", max_value=MAX_SALARY_BOUND,
                                  carry=["job_posting_sk", "scraped_at", "max_salary"])


def check_at_least_one(t: Tables) -> DataFrame:
    """Search terms none of whose history rows has a latitude."""
    return Q.check_at_least_one(t.job_history, "job_latitude", by="search_term")


def check_cardinality_equality(t: Tables) -> DataFrame:
    """(search term, row count) pairs found in only one of history and staging."""
    return Q.check_cardinality_equality(t.job_history, "search_term", t.staged, "search_query")


def check_equal_rowcount(t: Tables) -> DataFrame:
    """Search terms whose history and staged row counts differ."""
    return Q.check_equal_rowcount(t.job_history, t.staged, "search_term", "search_query",
                                  ["search_term"])


def check_fewer_rows_than(t: Tables) -> DataFrame:
    """Search terms where staged rows are not fewer than history rows."""
    return Q.check_fewer_rows_than(t.staged, t.job_history, "search_query", "search_term",
                                   ["search_term"])


def check_equality(t: Tables) -> DataFrame:
    """Normalized employer names present in only one of history and staging."""
    a = t.job_history.select(normalize_label("employer_name").alias("employer_name"))
    b = t.staged.select(normalize_label("employer_name").alias("employer_name"))
    return Q.check_equality(a, b, ["employer_name"])


def check_expression(t: Tables) -> DataFrame:
    """History rows whose minimum salary exceeds the maximum."""
    return Q.check_expression(t.job_history, "min_salary <= max_salary",
                              ["job_posting_sk", "scraped_at", "min_salary", "max_salary"])


def check_exclusive_ranges(t: Tables) -> DataFrame:
    """Ingestion runs whose time range is invalid or overlaps the next run."""
    out = Q.check_exclusive_ranges(t.ingest_runs, "triggered_at", "finished_at",
                                   gaps="allowed", zero_length=False, tiebreak=["run_id"])
    return out.select("run_id", "triggered_at", "finished_at", "next_triggered_at")


def check_not_accepted_values(t: Tables) -> DataFrame:
    """Employment types found in the deny list of non-canonical spellings."""
    return Q.check_not_accepted_values(t.job_history, "employment_type", EMPLOYMENT_TYPE_DENY_LIST)


def check_not_constant(t: Tables) -> DataFrame:
    """Search terms whose history rows all carry one country value."""
    return Q.check_not_constant(t.job_history, "job_country", by="search_term")


def check_not_empty_string(t: Tables) -> DataFrame:
    """History rows whose description is empty after trimming spaces."""
    return Q.check_not_empty_string(t.job_history, "job_description",
                                    carry=["job_posting_sk", "scraped_at"])


def check_not_null_proportion(t: Tables) -> DataFrame:
    """Search terms whose share of rows naming a publisher is below 99%."""
    return Q.check_not_null_proportion(t.job_history, "job_publisher",
                                       PUBLISHER_SHARE_AT_LEAST, 1.0, by="search_term")


def check_recency(t: Tables) -> DataFrame:
    """The newest loaded file, when it is older than two days at the given time."""
    return Q.check_recency(t.raw_jobs, "source_ingest_timestamp", "day", RECENCY_DAYS,
                           RECENCY_AS_OF)


def check_sequential(t: Tables) -> DataFrame:
    """Ingestion run ids that do not follow the previous id by one."""
    return (Q.check_sequential(t.ingest_runs, "run_id", 1)
            .select("run_id", F.col("previous_run_id")))


SUITE = {
    "check_not_null": check_not_null,
    "check_unique": check_unique,
    "check_unique_combination": check_unique_combination,
    "check_relationships": check_relationships,
    "check_relationships_where": check_relationships_where,
    "check_dimension_covers": check_dimension_covers,
    "check_grain_count": check_grain_count,
    "check_key_collisions": check_key_collisions,
    "check_accepted_range": check_accepted_range,
    "check_at_least_one": check_at_least_one,
    "check_cardinality_equality": check_cardinality_equality,
    "check_equal_rowcount": check_equal_rowcount,
    "check_fewer_rows_than": check_fewer_rows_than,
    "check_equality": check_equality,
    "check_expression": check_expression,
    "check_exclusive_ranges": check_exclusive_ranges,
    "check_not_accepted_values": check_not_accepted_values,
    "check_not_constant": check_not_constant,
    "check_not_empty_string": check_not_empty_string,
    "check_not_null_proportion": check_not_null_proportion,
    "check_recency": check_recency,
    "check_sequential": check_sequential,
}


def failure_score(name: str, violations: DataFrame) -> DataFrame:
    """One-row DataFrame (check_name, failures) for a check's violations.

    Most checks score their row count; row-count comparisons score the sum of
    their differences, and the set-equality check adds the imbalance between
    its two sides."""
    if name == "check_equal_rowcount":
        agg = F.coalesce(F.sum("difference"), F.lit(0))
    elif name == "check_fewer_rows_than":
        agg = F.coalesce(F.sum("excess"), F.lit(0))
    elif name == "check_equality":
        a = F.count_if(F.col("which_diff") == "a_minus_b")
        b = F.count_if(F.col("which_diff") == "b_minus_a")
        agg = F.count("*") + F.abs(a - b)
    else:
        agg = F.count("*")
    return violations.agg(agg.cast("long").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures")


def fused_row_counts(df: DataFrame, predicates: dict) -> DataFrame:
    """(check_name, failures) for several row-level checks of one table in a
    single scan: one ``count_if`` per predicate (NULL is not a violation)."""
    names = list(predicates)
    counts = df.agg(*[F.count_if(F.coalesce(predicates[n](), F.lit(False))).alias(n) for n in names])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failures"))
        for n in names])).alias("_c")).select("_c.*")


def quality_report(checks: dict[str, DataFrame], warn_if=None, error_if=None,
                   fused: list | None = None, where: dict | None = None) -> DataFrame:
    """Score every check in one job: (check_name, failures, should_warn,
    should_error).

    ``fused`` lists (table, {check name: predicate}) pairs of row-level checks
    counted together in one scan of their table.  ``where`` maps a check name
    to a SQL condition its violation rows must meet to count (for row-level
    checks, the same as filtering the checked rows).  Thresholds default to
    "not 0"; a threshold is a condition on the failure count such as ``"> 10"``
    or a function of the failures column, per check name when given as a dict.
    """
    where = where or {}
    parts = None
    for name, violations in checks.items():
        if name in where:
            violations = violations.where(F.expr(where[name]))
        part = failure_score(name, violations)
        parts = part if parts is None else parts.unionByName(part)
    for table, predicates in fused or []:
        preds = {n: (lambda p=p, n=n: p() & F.expr(where[n])) if n in where else p
                 for n, p in predicates.items()}
        part = fused_row_counts(table, preds)
        parts = part if parts is None else parts.unionByName(part)
    names = list(checks) + [n for _, preds in (fused or []) for n in preds]

    def flag(rule, name):
        r = rule.get(name) if isinstance(rule, dict) else rule
        if r is None:
            return F.col("failures") != 0
        if isinstance(r, str):
            return F.expr(f"failures {r}")
        return r(F.col("failures"))

    warn = None
    err = None
    for name in names:
        w, e = flag(warn_if, name), flag(error_if, name)
        warn = F.when(F.col("check_name") == name, w) if warn is None else warn.when(F.col("check_name") == name, w)
        err = F.when(F.col("check_name") == name, e) if err is None else err.when(F.col("check_name") == name, e)
    return parts.select("check_name", "failures", warn.alias("should_warn"), err.alias("should_error"))


def write_report(spark: SparkSession, suite: dict[str, Callable[[], DataFrame]], path: str,
                 fused: list | None = None) -> DataFrame:
    """Score the suite, write the report to ``path`` and return it as read back.

    All checks run in one job.  If that fails, each runs alone, and one that
    cannot run is reported with NULL failures, a warning and an error."""
    together = {name for _, predicates in fused or [] for name in predicates}
    try:
        checks = {name: fn() for name, fn in suite.items() if name not in together}
        quality_report(checks, fused=fused).coalesce(1).write.mode("append").parquet(path)
    except (PySparkException, Py4JJavaError):
        for name, fn in suite.items():
            try:
                quality_report({name: fn()}).write.mode("append").parquet(path)
            except (PySparkException, Py4JJavaError):
                logging.getLogger(__name__).exception("%s could not run", name)
                (spark.createDataFrame([(name, None, True, True)], "check_name string, failures long, "
                                       "should_warn boolean, should_error boolean")
                 .write.mode("append").parquet(path))
    return spark.read.parquet(path)


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the suite and write the report as a Parquet table under the
    workspace; returns the written table."""
    t = Tables(spark, data_dir, materialize_staged=True)
    return write_report(spark, {name: partial(fn, t) for name, fn in SUITE.items()},
                        new_run_dir(spark, "quality_report"),
                        fused=[(t.job_history, HISTORY_ROW_PREDICATES)])


def _runner(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Tables(spark, data_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_check_not_null = _runner(check_not_null)
run_check_unique = _runner(check_unique)
run_check_unique_combination = _runner(check_unique_combination)
run_check_relationships = _runner(check_relationships)
run_check_relationships_where = _runner(check_relationships_where)
run_check_dimension_covers = _runner(check_dimension_covers)
run_check_grain_count = _runner(check_grain_count)
run_check_key_collisions = _runner(check_key_collisions)
run_check_accepted_range = _runner(check_accepted_range)
run_check_at_least_one = _runner(check_at_least_one)
run_check_cardinality_equality = _runner(check_cardinality_equality)
run_check_equal_rowcount = _runner(check_equal_rowcount)
run_check_fewer_rows_than = _runner(check_fewer_rows_than)
run_check_equality = _runner(check_equality)
run_check_expression = _runner(check_expression)
run_check_exclusive_ranges = _runner(check_exclusive_ranges)
run_check_not_accepted_values = _runner(check_not_accepted_values)
run_check_not_constant = _runner(check_not_constant)
run_check_not_empty_string = _runner(check_not_empty_string)
run_check_not_null_proportion = _runner(check_not_null_proportion)
run_check_recency = _runner(check_recency)
run_check_sequential = _runner(check_sequential)


# ------------------------------------------------- reference SQL (DuckDB)

def _sql() -> dict:
    from hirelens.plans.staging import STAGE_POSTINGS_SQL as STAGED
    from hirelens.plans.star import (DIM_LOCATION_SQL, DIM_SKILLS_SQL, NORM_SQL,
                                     SKILL_BRIDGE_SQL)
    from hirelens.plans.analytics import KEY_COLLISION_RATE_SQL
    norm = NORM_SQL.format
    return {
        "check_not_null": "SELECT job_posting_sk, job_uid, job_id, scraped_at FROM job_history "
                          "WHERE employer_name IS NULL",
        "check_unique": "SELECT file_name AS unique_field, count(*)::BIGINT AS n_records FROM raw_jobs "
                        "WHERE file_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
        "check_unique_combination": "SELECT job_uid, employer_name, scraped_at, count(*)::BIGINT AS n_records "
                                    "FROM job_history GROUP BY ALL HAVING count(*) > 1",
        "check_relationships": f"SELECT * FROM ({SKILL_BRIDGE_SQL}) b WHERE skill_sk IS NOT NULL AND "
                               f"skill_sk NOT IN (SELECT skill_sk FROM ({DIM_SKILLS_SQL}) WHERE skill_sk IS NOT NULL)",
        "check_relationships_where": "SELECT response_id, run_id FROM job_responses c WHERE status = 200 "
                                     "AND run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ingest_runs p "
                                     "WHERE p.state <> 'running' AND p.run_id = c.run_id)",
        "check_dimension_covers": f"""
            SELECT DISTINCT {norm(c='job_city')} AS job_city, {norm(c='job_state')} AS job_state,
                   {norm(c='job_country')} AS job_country FROM ({STAGED}) s
            EXCEPT SELECT job_city, job_state, job_country FROM ({DIM_LOCATION_SQL})""",
        "check_grain_count": """
            SELECT * FROM (SELECT (SELECT count(*) FROM (SELECT DISTINCT job_posting_sk, scraped_at
                                                         FROM job_history))::BIGINT AS expected_count,
                                  (SELECT count(*) FROM job_history)::BIGINT AS actual_count)
            WHERE expected_count <> actual_count""",
        "check_key_collisions": f"SELECT * FROM ({KEY_COLLISION_RATE_SQL}) WHERE multiple_employer_rate > 0.03",
        "check_accepted_range": "SELECT job_posting_sk, scraped_at, max_salary FROM job_history "
                                "WHERE max_salary > 250000",
        "check_at_least_one": "SELECT search_term FROM job_history GROUP BY 1 HAVING count(job_latitude) = 0",
        "check_cardinality_equality": f"""
            WITH a AS (SELECT search_term AS value, count(*)::BIGINT AS num_rows FROM job_history GROUP BY 1),
                 b AS (SELECT search_query AS value, count(*)::BIGINT AS num_rows FROM ({STAGED}) GROUP BY 1)
            (SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)""",
        "check_equal_rowcount": f"""
            WITH a AS (SELECT search_term AS g, count(*) AS n FROM job_history GROUP BY 1),
                 b AS (SELECT search_query AS g, count(*) AS n FROM ({STAGED}) GROUP BY 1),
                 j AS (SELECT coalesce(a.g, b.g) AS search_term, coalesce(a.n, 0)::BIGINT AS count_a,
                              coalesce(b.n, 0)::BIGINT AS count_b
                       FROM a FULL JOIN b ON a.g IS NOT DISTINCT FROM b.g)
            SELECT *, abs(count_a - count_b)::BIGINT AS difference FROM j WHERE count_a <> count_b""",
        "check_fewer_rows_than": f"""
            WITH a AS (SELECT search_query AS g, count(*) AS n FROM ({STAGED}) GROUP BY 1),
                 b AS (SELECT search_term AS g, count(*) AS n FROM job_history GROUP BY 1),
                 j AS (SELECT coalesce(a.g, b.g) AS search_term, coalesce(a.n, 0)::BIGINT AS count_a,
                              coalesce(b.n, 0)::BIGINT AS count_b
                       FROM a FULL JOIN b ON a.g IS NOT DISTINCT FROM b.g)
            SELECT *, (CASE WHEN count_a = count_b THEN 1 ELSE count_a - count_b END)::BIGINT AS excess
            FROM j WHERE count_a >= count_b""",
        "check_equality": f"""
            WITH a AS (SELECT DISTINCT {norm(c='employer_name')} AS employer_name FROM job_history),
                 b AS (SELECT DISTINCT {norm(c='employer_name')} AS employer_name FROM ({STAGED}))
            (SELECT employer_name, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
            UNION ALL
            (SELECT employer_name, 'b_minus_a' AS which_diff FROM (SELECT * FROM b EXCEPT SELECT * FROM a))""",
        "check_expression": "SELECT job_posting_sk, scraped_at, min_salary, max_salary FROM job_history "
                            "WHERE (min_salary <= max_salary) = false",
        "check_exclusive_ranges": """
            SELECT run_id, triggered_at, finished_at, next_triggered_at FROM (
              SELECT *, lead(triggered_at) OVER (ORDER BY triggered_at, finished_at NULLS LAST, run_id)
                        AS next_triggered_at FROM ingest_runs)
            WHERE triggered_at IS NULL OR finished_at IS NULL OR NOT (triggered_at < finished_at)
               OR (next_triggered_at IS NOT NULL AND NOT coalesce(finished_at <= next_triggered_at, false))""",
        "check_not_accepted_values": "SELECT DISTINCT employment_type AS value FROM job_history "
                                     "WHERE employment_type IN ('Full-time', 'FULL_TIME', 'full time')",
        "check_not_constant": "SELECT search_term FROM job_history GROUP BY 1 "
                              "HAVING count(DISTINCT job_country) = 1",
        "check_not_empty_string": "SELECT job_posting_sk, scraped_at FROM job_history "
                                  "WHERE trim(job_description, ' ') = ''",
        "check_not_null_proportion": """
            SELECT search_term, count(job_publisher)::DOUBLE / count(*) AS not_null_proportion
            FROM job_history GROUP BY 1
            HAVING count(job_publisher)::DOUBLE / count(*) < 0.99 OR count(job_publisher)::DOUBLE / count(*) > 1""",
        "check_recency": """
            SELECT * FROM (SELECT max(source_ingest_timestamp) AS most_recent,
                                  TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 2 DAY AS threshold
                           FROM raw_jobs)
            WHERE most_recent IS NULL OR most_recent < threshold""",
        "check_sequential": """
            SELECT run_id, previous_run_id FROM (
              SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM ingest_runs)
            WHERE previous_run_id IS NOT NULL AND run_id IS DISTINCT FROM previous_run_id + 1""",
    }


CHECK_SQL = _sql()


def _report_sql() -> str:
    parts = []
    for name, sql in CHECK_SQL.items():
        if name == "check_equal_rowcount":
            score = "coalesce(sum(difference), 0)"
        elif name == "check_fewer_rows_than":
            score = "coalesce(sum(excess), 0)"
        elif name == "check_equality":
            score = ("count(*) + abs(count(*) FILTER (WHERE which_diff = 'a_minus_b') "
                     "- count(*) FILTER (WHERE which_diff = 'b_minus_a'))")
        else:
            score = "count(*)"
        parts.append(f"SELECT '{name}' AS check_name, ({score})::BIGINT AS failures FROM ({sql})")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error "
            f"FROM ({body})")


QUALITY_REPORT_SQL = _report_sql()
