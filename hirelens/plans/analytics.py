"""Posting analyses by role, employer, location, salary, week and skill.

A posting (``job_posting_sk``) counts in every tracked role that any of its
snapshots is classified as; analyses read all snapshots.  Per-posting facts
are first reduced with an aggregate keyed by posting (map-side combined), and
only then counted per role, so a role or employer holding a large share of
the rows is summed from partial counts rather than gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.labels import OTHER_ROLE, TRACKED_ROLES, classify_role, normalize_label
from hirelens.functions.numeric import percent_half_up
from hirelens.plans.star import dim_skills, posting_skills, skill_bridge
from hirelens.session import use_utc
from hirelens.sources.tables import read_table

# Column names of the wide skill report, one per tracked role.
ROLE_COLUMNS = {"Data Engineer": "data_engineer", "Analytics Engineer": "analytics_engineer",
                "BI Engineer": "bi_engineer"}

# DuckDB form of the role rule, used by the reference SQL below.
ROLE_SQL = """CASE
  WHEN lower(job_title) LIKE '%analytics engineer%' THEN 'Analytics Engineer'
  WHEN lower(job_title) LIKE '%data engineer%' OR lower(job_title) LIKE '%data & ai engineer%'
    THEN 'Data Engineer'
  WHEN lower(job_title) LIKE '%business intelligence engineer%' OR lower(job_title) LIKE '%bi engineer%'
    THEN 'BI Engineer'
  ELSE 'Other' END"""


def _pct_sql(n: str, d: str) -> str:
    return f"((20000 * ({n}) + ({d})) // (2 * ({d}))) / 100.0"


def with_role(history: DataFrame, title_col: str = "job_title") -> DataFrame:
    return history.withColumn("job_role", classify_role(title_col))


def classify_titles(history: DataFrame) -> DataFrame:
    """Each distinct job title (NULL included) with its role."""
    return history.select("job_title").distinct().select(
        "job_title", classify_role("job_title").alias("job_role"))


ROLE_FLAGS = tuple(f"_role{i}" for i in range(len(TRACKED_ROLES)))
REMOTE_FLAGS = tuple(f"_remote{i}" for i in range(len(TRACKED_ROLES)))


def posting_role_profile(history: DataFrame, with_remote: bool = False) -> DataFrame:
    """One row per posting with a tracked role: a 0/1 flag per tracked role
    (any snapshot of that role) and, optionally, per role whether a snapshot
    of that role is remote (NULL is not remote).

    It is one aggregate keyed by posting, combined map-side, so a posting or
    role holding many rows costs no more than its partial results; the
    result stays partitioned by posting for the joins that follow.
    """
    role = classify_role("job_title")
    remote = F.coalesce(F.col("is_remote"), F.lit(False))
    aggs = [F.max((role == r).cast("int")).alias(f) for r, f in zip(TRACKED_ROLES, ROLE_FLAGS)]
    if with_remote:
        aggs += [F.max(((role == r) & remote).cast("int")).alias(f)
                 for r, f in zip(TRACKED_ROLES, REMOTE_FLAGS)]
    return (history.groupBy("job_posting_sk").agg(*aggs)
            .where(F.greatest(*[F.col(f) for f in ROLE_FLAGS]) > 0))


def _per_role(df: DataFrame, value_cols: dict, keys=()) -> DataFrame:
    """Turn per-role columns into (keys..., job_role, values...) rows."""
    structs = [F.struct(F.lit(role).alias("job_role"),
                        *[F.col(cols[i]).cast("long").alias(name) for name, cols in value_cols.items()])
               for i, role in enumerate(TRACKED_ROLES)]
    return df.select(*keys, F.explode(F.array(*structs)).alias("_r")).select(*keys, "_r.*")


def role_totals(profile: DataFrame, with_remote: bool = False) -> DataFrame:
    """(job_role, total_postings[, remote_postings]) for roles with postings:
    at most one row per tracked role."""
    sums = [F.sum(f).alias(f) for f in ROLE_FLAGS]
    values = {"total_postings": ROLE_FLAGS}
    if with_remote:
        sums += [F.sum(f).alias(f) for f in REMOTE_FLAGS]
        values["remote_postings"] = REMOTE_FLAGS
    return _per_role(profile.agg(*sums), values).where(F.col("total_postings") > 0)


def postings_by_role(history: DataFrame) -> DataFrame:
    """Distinct postings per tracked role, largest first."""
    return (role_totals(posting_role_profile(history))
            .orderBy(F.desc("total_postings"), "job_role"))


def remote_share_by_role(history: DataFrame) -> DataFrame:
    """Per tracked role: distinct postings, remote postings and their share.

    A posting is remote in a role when a snapshot of that role says so; a
    NULL flag is not remote.
    """
    return (role_totals(posting_role_profile(history, with_remote=True), with_remote=True)
            .withColumn("remote_percentage",
                        percent_half_up("remote_postings", "total_postings"))
            .orderBy(F.desc("remote_percentage"), "job_role"))


def skill_demand(history: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Per (skill, tracked role): postings with the skill, all postings of the
    role, and the share; role totals include postings without skills.

    The posting profile (partitioned by posting) is joined to the posting's
    skills and summed per skill, so each posting's roles travel as three
    flags instead of one row per role.
    """
    profile = posting_role_profile(history)
    totals = role_totals(profile).withColumnRenamed("total_postings", "jobs_pr_title")
    per_skill = (profile.join(posting_skills(bridge, skills), "job_posting_sk")
                 .groupBy("skill_name").agg(*[F.sum(f).alias(f) for f in ROLE_FLAGS]))
    counts = _per_role(per_skill, {"jobs_pr_skill": ROLE_FLAGS}, keys=["skill_name"]) \
        .where(F.col("jobs_pr_skill") > 0)
    # At most one row per tracked role: a proven bound, so broadcast it.
    return (counts.join(F.broadcast(totals), "job_role")
            .select("skill_name", "job_role", "jobs_pr_skill", "jobs_pr_title",
                    percent_half_up("jobs_pr_skill", "jobs_pr_title").alias("skill_percentage")))


def skill_demand_by_role(demand: DataFrame) -> DataFrame:
    """One wide row per skill: its share of each tracked role's postings,
    0 where absent, ordered by the three shares descending."""
    cols = [F.coalesce(F.max(F.when(F.col("job_role") == role, F.col("skill_percentage"))),
                       F.lit(0.0)).alias(name) for role, name in ROLE_COLUMNS.items()]
    wide = demand.groupBy(F.col("skill_name").alias("skill")).agg(*cols)
    return wide.orderBy(*[F.desc(c) for c in ROLE_COLUMNS.values()], "skill")


def key_collision_rate(df: DataFrame, key: str = "job_uid", attr: str = "employer_name",
                       out: str = "multiple_employer_rate") -> DataFrame:
    """Share of keys seen with two or more distinct attribute values, over
    rows where both are set; NULL on empty input."""
    per_key = (df.where(F.col(key).isNotNull() & F.col(attr).isNotNull())
               .groupBy(key).agg(F.countDistinct(attr).alias("_n")))
    return per_key.agg(
        F.try_divide(F.count_if(F.col("_n") > 1).cast("double"),
                     F.count("*").cast("double")).alias(out))


def posting_duration_by_role(history: DataFrame) -> DataFrame:
    """Per tracked role: postings, mean and longest span in days between a
    posting's first and last UTC scrape date (over all its snapshots)."""
    role = classify_role("job_title")
    flags = [F.max((role == r).cast("int")).alias(f"_r{i}") for i, r in enumerate(TRACKED_ROLES)]
    per_posting = (history.groupBy("job_posting_sk")
                   .agg(F.datediff(F.max(F.to_date("scraped_at")),
                                   F.min(F.to_date("scraped_at"))).alias("active_days"), *flags))
    exploded = per_posting.select(
        "active_days",
        F.explode(F.array(*[F.when(F.col(f"_r{i}") == 1, F.lit(r))
                            for i, r in enumerate(TRACKED_ROLES)])).alias("job_role")
    ).where(F.col("job_role").isNotNull())
    return (exploded.groupBy("job_role")
            .agg(F.count("*").alias("postings"),
                 F.avg("active_days").alias("avg_active_days"),
                 F.max("active_days").cast("int").alias("max_active_days"))
            .orderBy("job_role"))


def postings_by_employer(history: DataFrame) -> DataFrame:
    """Per normalized employer: distinct postings, snapshot rows, remote postings."""
    per_posting = (history.select(normalize_label("employer_name").alias("employer_name"),
                                  "job_posting_sk",
                                  F.coalesce("is_remote", F.lit(False)).cast("int").alias("_r"))
                   .groupBy("employer_name", "job_posting_sk")
                   .agg(F.count("*").alias("_rows"), F.max("_r").alias("_remote")))
    return (per_posting.groupBy("employer_name")
            .agg(F.count("job_posting_sk").alias("total_postings"),
                 F.sum("_rows").cast("long").alias("snapshots"),
                 F.sum("_remote").cast("long").alias("remote_postings")))


def postings_by_location(history: DataFrame) -> DataFrame:
    """Per normalized (state, country): distinct postings and remote postings."""
    per_posting = (history.select(normalize_label("job_state").alias("job_state"),
                                  normalize_label("job_country").alias("job_country"),
                                  "job_posting_sk",
                                  F.coalesce("is_remote", F.lit(False)).cast("int").alias("_r"))
                   .groupBy("job_state", "job_country", "job_posting_sk")
                   .agg(F.max("_r").alias("_remote")))
    return (per_posting.groupBy("job_state", "job_country")
            .agg(F.count("job_posting_sk").alias("total_postings"),
                 F.sum("_remote").cast("long").alias("remote_postings")))


def salary_range_by_role(history: DataFrame) -> DataFrame:
    """Per (row's tracked role, pay period): distinct postings with both
    salaries, lowest minimum, highest maximum and mean midpoint over rows."""
    rows = (with_role(history)
            .where((F.col("job_role") != OTHER_ROLE) & F.col("min_salary").isNotNull()
                   & F.col("max_salary").isNotNull()))
    return (rows.groupBy("job_role", "salary_period")
            .agg(F.countDistinct("job_posting_sk").alias("postings"),
                 F.min("min_salary").alias("min_salary_low"),
                 F.max("max_salary").alias("max_salary_high"),
                 F.avg(((F.col("min_salary") + F.col("max_salary")) / 2).cast("double"))
                 .alias("avg_midpoint")))


def _week_start(ts_col: str = "scraped_at"):
    return F.date_trunc("week", F.col(ts_col)).cast("date")


def remote_share_by_week(history: DataFrame) -> DataFrame:
    """Per ISO week (Monday) and tracked role: distinct postings seen, how many
    of them were remote in that week's snapshots of the role, and the share."""
    per_posting = (with_role(history).where(F.col("job_role") != OTHER_ROLE)
                   .select(_week_start().alias("week_start"), "job_role", "job_posting_sk",
                           F.coalesce("is_remote", F.lit(False)).cast("int").alias("_r"))
                   .groupBy("week_start", "job_role", "job_posting_sk")
                   .agg(F.max("_r").alias("_remote")))
    return (per_posting.groupBy("week_start", "job_role")
            .agg(F.count("*").alias("total_postings"),
                 F.sum("_remote").cast("long").alias("remote_postings"))
            .withColumn("remote_percentage",
                        percent_half_up("remote_postings", "total_postings"))
            .orderBy("week_start", "job_role"))


def daily_new_postings(history: DataFrame) -> DataFrame:
    """Postings first seen per day over a gap-free calendar, with a running
    total.  The calendar spans the first-seen days, one row per day, so it is
    bounded by the data's date range; the running sum runs over it."""
    firsts = (history.groupBy("job_posting_sk")
              .agg(F.min(F.to_date("scraped_at")).alias("date_day"))
              .where(F.col("date_day").isNotNull())
              .groupBy("date_day").agg(F.count("*").alias("new_postings")))
    bounds = firsts.agg(F.min("date_day").alias("lo"), F.max("date_day").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day"))
    days = (calendar.join(firsts, "date_day", "left")
            .select("date_day", F.coalesce("new_postings", F.lit(0)).cast("long").alias("new_postings")))
    running = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("cumulative_postings", F.sum("new_postings").over(running).cast("long"))
            .orderBy("date_day"))


def skill_demand_by_week(history: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Per ISO week and skill: distinct postings seen that week carrying the
    skill, and all distinct postings seen that week."""
    weekly = history.select(_week_start().alias("week_start"), "job_posting_sk").distinct()
    totals = weekly.groupBy("week_start").agg(F.count("*").alias("week_postings"))
    per_skill = (weekly.join(posting_skills(bridge, skills), "job_posting_sk")
                 .groupBy("week_start", "skill_name").agg(F.count("*").alias("postings")))
    return (per_skill.join(totals, "week_start")
            .select("week_start", "skill_name", "postings", "week_postings")
            .orderBy("week_start", "skill_name"))


def skill_cooccurrence(bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Postings carrying each unordered pair of distinct skills.

    Postings are first grouped by their sorted skill set (a posting's set is
    bounded by the taxonomy) and counted per distinct set, map-side
    combined; pairs are then formed once per distinct set and weighted by
    its posting count, so the pair expansion scales with the number of
    distinct skill combinations rather than with the number of postings.
    """
    sets = (posting_skills(bridge, skills).groupBy("job_posting_sk")
            .agg(F.array_sort(F.collect_set("skill_name")).alias("_skills"))
            .groupBy("_skills").agg(F.count("*").alias("_n")))
    firsts = sets.select("_skills", "_n", F.posexplode("_skills").alias("_i", "skill_a"))
    pairs = firsts.select("_n", "skill_a", "_i",
                          F.posexplode("_skills").alias("_j", "skill_b")).where(F.col("_j") > F.col("_i"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("_n").cast("long").alias("postings"))


def approx_postings_by_role(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct postings per tracked role.

    One aggregation with a fixed-size sketch per role: no shuffle of
    posting keys, so it suits histories too large for an exact distinct.
    """
    return (with_role(history).where(F.col("job_role") != OTHER_ROLE)
            .groupBy("job_role")
            .agg(F.approx_count_distinct("job_posting_sk", rsd).alias("approx_postings")))


def approx_skill_reach(bridge: DataFrame, skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct postings carrying each skill."""
    return (bridge.join(skills.select("skill_sk", "skill_name"), "skill_sk")
            .groupBy("skill_name")
            .agg(F.approx_count_distinct("job_posting_sk", rsd).alias("approx_postings")))


def skill_salary_by_role(history: DataFrame, bridge: DataFrame, skills: DataFrame) -> DataFrame:
    """Per (skill, tracked role): postings with a stated yearly salary and the
    mean of their midpoints.

    A posting's midpoint is the mean of (min + max) / 2 over its snapshots
    with period 'YEAR' and both bounds set, so repeat scrapes do not weigh a
    posting more.  Roles and skills are the posting's, as in skill_demand.
    The per-posting pay, the role profile and the skills all join on the
    posting key.
    """
    pay = (history.where((F.col("salary_period") == "YEAR") & F.col("min_salary").isNotNull()
                         & F.col("max_salary").isNotNull())
           .groupBy("job_posting_sk")
           .agg(F.avg(((F.col("min_salary") + F.col("max_salary")) / 2).cast("double")).alias("_mid")))
    joined = (posting_role_profile(history).join(pay, "job_posting_sk")
              .join(posting_skills(bridge, skills), "job_posting_sk"))
    per_role = _per_role(joined, {"_has": ROLE_FLAGS}, keys=["skill_name", "_mid"]) \
        .where(F.col("_has") > 0)
    return (per_role.groupBy("skill_name", "job_role")
            .agg(F.count("*").alias("postings"), F.avg("_mid").alias("avg_midpoint")))


def posting_churn_by_week(history: DataFrame) -> DataFrame:
    """Per ISO week (Monday) and tracked role: postings first seen that week
    and postings last seen that week, over all snapshots of each posting.

    One aggregate keyed by posting yields its roles and first and last scrape;
    each posting then contributes one 'new' and one 'last seen' event per role.
    """
    role = classify_role("job_title")
    profile = (history.groupBy("job_posting_sk")
               .agg(*[F.max((role == r).cast("int")).alias(f) for r, f in zip(TRACKED_ROLES, ROLE_FLAGS)],
                    F.min("scraped_at").alias("_first"), F.max("scraped_at").alias("_last"))
               .where(F.col("_first").isNotNull()))
    events = profile.select(
        *ROLE_FLAGS,
        F.explode(F.array(
            F.struct(F.date_trunc("week", "_first").cast("date").alias("week_start"),
                     F.lit(1).alias("_new"), F.lit(0).alias("_gone")),
            F.struct(F.date_trunc("week", "_last").cast("date").alias("week_start"),
                     F.lit(0).alias("_new"), F.lit(1).alias("_gone")))).alias("_e")
    ).select(*ROLE_FLAGS, "_e.*")
    per_role = _per_role(events, {"_has": ROLE_FLAGS}, keys=["week_start", "_new", "_gone"]) \
        .where(F.col("_has") > 0)
    return (per_role.groupBy("week_start", "job_role")
            .agg(F.sum("_new").cast("long").alias("new_postings"),
                 F.sum("_gone").cast("long").alias("last_seen_postings"))
            .orderBy("week_start", "job_role"))


# ---------------------------------------------------------------- runners

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "job_history")


def _skill_inputs(spark: SparkSession, data_dir: str):
    history = _history(spark, data_dir)
    taxonomy = read_table(spark, data_dir, "skill_lookup")
    exclusions = read_table(spark, data_dir, "skill_exclusions")
    return history, skill_bridge(history, taxonomy, exclusions), dim_skills(taxonomy)


def run_classify_roles(spark, data_dir):
    """Each distinct job title of the history with its tracked role (or 'Other')."""
    return classify_titles(_history(spark, data_dir))


def run_postings_by_role(spark, data_dir):
    """Distinct postings per tracked role over all snapshots, largest first."""
    return postings_by_role(_history(spark, data_dir))


def run_remote_share_by_role(spark, data_dir):
    """Distinct and remote postings per tracked role, with the remote share."""
    return remote_share_by_role(_history(spark, data_dir))


def run_skill_demand(spark, data_dir):
    """Per skill and tracked role: postings with the skill, role total and share."""
    return skill_demand(*_skill_inputs(spark, data_dir))


def run_skill_demand_by_role(spark, data_dir):
    """Flagship: each skill's share of Data, Analytics and BI Engineer postings."""
    return skill_demand_by_role(skill_demand(*_skill_inputs(spark, data_dir)))


def run_key_collision_rate(spark, data_dir):
    """Share of posting identifiers seen with more than one employer name."""
    return key_collision_rate(_history(spark, data_dir))


def run_posting_duration_by_role(spark, data_dir):
    """Mean and longest span between first and last sighting, per role."""
    return posting_duration_by_role(_history(spark, data_dir))


def run_postings_by_employer(spark, data_dir):
    """Distinct postings, snapshots and remote postings per normalized employer."""
    return postings_by_employer(_history(spark, data_dir))


def employer_location_cuts(history: DataFrame) -> DataFrame:
    """Per normalized (employer, state): distinct postings, how many of them
    were ever remote there, and their percentage."""
    cut = ["employer_name", "job_state"]
    per_posting = (history.select(*[normalize_label(c).alias(c) for c in cut], "job_posting_sk",
                                  F.coalesce("is_remote", F.lit(False)).cast("int").alias("_r"))
                   .groupBy(*cut, "job_posting_sk").agg(F.max("_r").alias("_remote")))
    return (per_posting.groupBy(*cut)
            .agg(F.count("*").alias("total_postings"), F.sum("_remote").cast("long").alias("remote_postings"))
            .withColumn("remote_percentage", percent_half_up("remote_postings", "total_postings")))


def search_query_yield(history: DataFrame) -> DataFrame:
    """Per search term: scrapes spent, postings found, those it found first
    (or at the same time as another term) and those that no other term found."""
    posting = Window.partitionBy("job_posting_sk")
    found = (history.groupBy("search_term", "job_posting_sk").agg(F.min("scraped_at").alias("_first"))
             .select("search_term", (F.col("_first") == F.min("_first").over(posting)).cast("long").alias("_is_first"),
                     (F.count("*").over(posting) == 1).cast("long").alias("_alone"))
             .groupBy("search_term").agg(F.count("*").alias("postings"), F.sum("_is_first").alias("first_found_postings"),
                                         F.sum("_alone").alias("exclusive_postings")))
    scrapes = (history.select(F.col("search_term").alias("_term"), "scraped_at").distinct()
               .groupBy("_term").agg(F.count("*").alias("scrapes")))
    return (found.join(scrapes, F.col("search_term").eqNullSafe(F.col("_term")))
            .select("search_term", "scrapes", "postings", "first_found_postings", "exclusive_postings"))


def run_employer_location_cuts(spark, data_dir):
    """Where each employer hires, and how much of it is remote."""
    return employer_location_cuts(_history(spark, data_dir))


def run_search_query_yield(spark, data_dir):
    """What each search query brings for the requests it costs."""
    return search_query_yield(_history(spark, data_dir))


def run_postings_by_location(spark, data_dir):
    """Distinct and remote postings per normalized state and country."""
    return postings_by_location(_history(spark, data_dir))


def run_salary_range_by_role(spark, data_dir):
    """Salary bounds and mean midpoint per tracked role and pay period."""
    return salary_range_by_role(_history(spark, data_dir))


def run_remote_share_by_week(spark, data_dir):
    """Weekly distinct and remote postings per tracked role."""
    return remote_share_by_week(_history(spark, data_dir))


def run_daily_new_postings(spark, data_dir):
    """Postings first seen per day on a gap-free calendar, with a running total."""
    return daily_new_postings(_history(spark, data_dir))


def run_skill_demand_by_week(spark, data_dir):
    """Weekly distinct postings carrying each skill, and all postings that week."""
    return skill_demand_by_week(*_skill_inputs(spark, data_dir))


def run_skill_cooccurrence(spark, data_dir):
    """Postings carrying each pair of skills together."""
    _, bridge, skills = _skill_inputs(spark, data_dir)
    return skill_cooccurrence(bridge, skills)


def run_skill_salary_by_role(spark, data_dir):
    """Mean yearly pay midpoint of postings per skill and tracked role."""
    return skill_salary_by_role(*_skill_inputs(spark, data_dir))


def run_posting_churn_by_week(spark, data_dir):
    """Postings first seen and last seen per ISO week and tracked role."""
    return posting_churn_by_week(_history(spark, data_dir))


def run_approx_postings_by_role(spark, data_dir):
    """HyperLogLog estimate of distinct postings per tracked role."""
    return approx_postings_by_role(_history(spark, data_dir))


def run_approx_skill_reach(spark, data_dir):
    """HyperLogLog estimate of distinct postings carrying each skill."""
    _, bridge, skills = _skill_inputs(spark, data_dir)
    return approx_skill_reach(bridge, skills)


# ------------------------------------------------- reference SQL (DuckDB)

CLASSIFY_ROLES_SQL = f"""
SELECT job_title, {ROLE_SQL} AS job_role FROM (SELECT DISTINCT job_title FROM job_history)
"""

_POSTING_ROLES_SQL = f"""
SELECT DISTINCT job_posting_sk, {ROLE_SQL} AS job_role FROM job_history
"""

POSTINGS_BY_ROLE_SQL = f"""
SELECT job_role, count(*)::BIGINT AS total_postings
FROM ({_POSTING_ROLES_SQL}) WHERE job_role <> 'Other'
GROUP BY job_role ORDER BY total_postings DESC
"""

REMOTE_SHARE_BY_ROLE_SQL = f"""
WITH pr AS (
  SELECT job_posting_sk, {ROLE_SQL} AS job_role, bool_or(coalesce(is_remote, false)) AS remote
  FROM job_history GROUP BY 1, 2)
SELECT job_role, count(*)::BIGINT AS total_postings,
       sum(CASE WHEN remote THEN 1 ELSE 0 END)::BIGINT AS remote_postings,
       {_pct_sql("sum(CASE WHEN remote THEN 1 ELSE 0 END)", "count(*)")} AS remote_percentage
FROM pr WHERE job_role <> 'Other' GROUP BY job_role ORDER BY remote_percentage DESC
"""

KEY_COLLISION_RATE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE n > 1)::DOUBLE / count(*) END AS multiple_employer_rate
FROM (SELECT job_uid, count(DISTINCT employer_name) AS n FROM job_history
      WHERE job_uid IS NOT NULL AND employer_name IS NOT NULL GROUP BY job_uid)
"""

POSTING_DURATION_BY_ROLE_SQL = f"""
WITH days AS (
  SELECT job_posting_sk,
         date_diff('day', min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)), max(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE))) AS d
  FROM job_history GROUP BY 1),
pr AS ({_POSTING_ROLES_SQL})
SELECT job_role, count(*)::BIGINT AS postings, avg(d)::DOUBLE AS avg_active_days,
       max(d)::INTEGER AS max_active_days
FROM pr JOIN days USING (job_posting_sk) WHERE job_role <> 'Other' GROUP BY job_role
"""

_NORM_SQL = "trim(upper(replace(coalesce({c}, 'Unknown'), 'ß', 'ss')), ' ')"

POSTINGS_BY_EMPLOYER_SQL = f"""
SELECT {_NORM_SQL.format(c='employer_name')} AS employer_name,
       count(DISTINCT job_posting_sk)::BIGINT AS total_postings,
       count(*)::BIGINT AS snapshots,
       count(DISTINCT CASE WHEN is_remote THEN job_posting_sk END)::BIGINT AS remote_postings
FROM job_history GROUP BY 1
"""

POSTINGS_BY_LOCATION_SQL = f"""
SELECT {_NORM_SQL.format(c='job_state')} AS job_state,
       {_NORM_SQL.format(c='job_country')} AS job_country,
       count(DISTINCT job_posting_sk)::BIGINT AS total_postings,
       count(DISTINCT CASE WHEN is_remote THEN job_posting_sk END)::BIGINT AS remote_postings
FROM job_history GROUP BY 1, 2
"""

EMPLOYER_LOCATION_CUTS_SQL = f"""
SELECT *, {_pct_sql("remote_postings", "total_postings")} AS remote_percentage FROM (
  SELECT {_NORM_SQL.format(c='employer_name')} AS employer_name, {_NORM_SQL.format(c='job_state')} AS job_state,
         count(DISTINCT job_posting_sk)::BIGINT AS total_postings,
         count(DISTINCT CASE WHEN is_remote THEN job_posting_sk END)::BIGINT AS remote_postings
  FROM job_history GROUP BY 1, 2)
"""

SEARCH_QUERY_YIELD_SQL = """
SELECT h.search_term, count(DISTINCT h.scraped_at)::BIGINT AS scrapes, count(DISTINCT h.job_posting_sk)::BIGINT AS postings,
       count(DISTINCT CASE WHEN h.scraped_at = p.first THEN h.job_posting_sk END)::BIGINT AS first_found_postings,
       count(DISTINCT CASE WHEN p.terms = 1 THEN h.job_posting_sk END)::BIGINT AS exclusive_postings
FROM job_history h JOIN (
  SELECT job_posting_sk, min(scraped_at) AS first,
         count(DISTINCT search_term) + max((search_term IS NULL)::INT) AS terms
  FROM job_history GROUP BY 1) p USING (job_posting_sk)
GROUP BY 1
"""

SALARY_RANGE_BY_ROLE_SQL = f"""
SELECT job_role, salary_period, count(DISTINCT job_posting_sk)::BIGINT AS postings,
       min(min_salary) AS min_salary_low, max(max_salary) AS max_salary_high,
       avg((min_salary + max_salary) / 2)::DOUBLE AS avg_midpoint
FROM (SELECT *, {ROLE_SQL} AS job_role FROM job_history)
WHERE job_role <> 'Other' AND min_salary IS NOT NULL AND max_salary IS NOT NULL
GROUP BY 1, 2
"""

REMOTE_SHARE_BY_WEEK_SQL = f"""
WITH pr AS (
  SELECT date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week_start,
         {ROLE_SQL} AS job_role, job_posting_sk,
         bool_or(coalesce(is_remote, false)) AS remote
  FROM job_history GROUP BY 1, 2, 3)
SELECT week_start, job_role, count(*)::BIGINT AS total_postings,
       sum(CASE WHEN remote THEN 1 ELSE 0 END)::BIGINT AS remote_postings,
       {_pct_sql("sum(CASE WHEN remote THEN 1 ELSE 0 END)", "count(*)")} AS remote_percentage
FROM pr WHERE job_role <> 'Other' GROUP BY 1, 2
"""

DAILY_NEW_POSTINGS_SQL = """
WITH firsts AS (
  SELECT min(CAST(scraped_at AT TIME ZONE 'UTC' AS DATE)) AS d FROM job_history
  GROUP BY job_posting_sk),
per_day AS (SELECT d, count(*) AS n FROM firsts WHERE d IS NOT NULL GROUP BY d),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date_day
        FROM per_day HAVING min(d) IS NOT NULL)
SELECT date_day, coalesce(n, 0)::BIGINT AS new_postings,
       (sum(coalesce(n, 0)) OVER (ORDER BY date_day))::BIGINT AS cumulative_postings
FROM cal LEFT JOIN per_day ON per_day.d = cal.date_day
"""

_POSTING_SKILLS_SQL = """
SELECT DISTINCT b.job_posting_sk, s.skill_name FROM bridge b JOIN dim_skills s USING (skill_sk)
"""


def _with_bridge(body: str) -> str:
    from hirelens.plans.star import DIM_SKILLS_SQL, SKILL_BRIDGE_SQL
    return (f"WITH bridge AS ({SKILL_BRIDGE_SQL}), dim_skills AS ({DIM_SKILLS_SQL}), "
            f"ps AS ({_POSTING_SKILLS_SQL}) " + body)


SKILL_DEMAND_SQL = _with_bridge(f"""
, pr AS (SELECT * FROM ({_POSTING_ROLES_SQL}) WHERE job_role <> 'Other'),
tot AS (SELECT job_role, count(*) AS d FROM pr GROUP BY 1),
n AS (SELECT ps.skill_name, pr.job_role, count(*) AS n FROM pr JOIN ps USING (job_posting_sk)
      GROUP BY 1, 2)
SELECT n.skill_name, n.job_role, n.n::BIGINT AS jobs_pr_skill, tot.d::BIGINT AS jobs_pr_title,
       {_pct_sql('n.n', 'tot.d')} AS skill_percentage
FROM n JOIN tot USING (job_role)
""")

SKILL_DEMAND_BY_ROLE_SQL = f"""
WITH demand AS ({SKILL_DEMAND_SQL})
SELECT skill_name AS skill,
  coalesce(max(CASE WHEN job_role = 'Data Engineer' THEN skill_percentage END), 0)::DOUBLE AS data_engineer,
  coalesce(max(CASE WHEN job_role = 'Analytics Engineer' THEN skill_percentage END), 0)::DOUBLE
    AS analytics_engineer,
  coalesce(max(CASE WHEN job_role = 'BI Engineer' THEN skill_percentage END), 0)::DOUBLE AS bi_engineer
FROM demand GROUP BY 1
ORDER BY data_engineer DESC, analytics_engineer DESC, bi_engineer DESC
"""

SKILL_DEMAND_BY_WEEK_SQL = _with_bridge("""
, wk AS (SELECT DISTINCT date_trunc('week', scraped_at AT TIME ZONE 'UTC')::DATE AS week_start,
                job_posting_sk FROM job_history),
tot AS (SELECT week_start, count(*) AS week_postings FROM wk GROUP BY 1)
SELECT wk.week_start, ps.skill_name, count(*)::BIGINT AS postings, tot.week_postings::BIGINT AS week_postings
FROM wk JOIN ps USING (job_posting_sk) JOIN tot USING (week_start)
GROUP BY 1, 2, tot.week_postings
""")

SKILL_COOCCURRENCE_SQL = _with_bridge("""
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*)::BIGINT AS postings
FROM ps a JOIN ps b ON a.job_posting_sk = b.job_posting_sk AND a.skill_name < b.skill_name
GROUP BY 1, 2
""")

SKILL_SALARY_BY_ROLE_SQL = _with_bridge(f"""
, pay AS (SELECT job_posting_sk, avg((min_salary + max_salary) / 2)::DOUBLE AS mid FROM job_history
          WHERE salary_period = 'YEAR' AND min_salary IS NOT NULL AND max_salary IS NOT NULL GROUP BY 1),
pr AS (SELECT * FROM ({_POSTING_ROLES_SQL}) WHERE job_role <> 'Other')
SELECT ps.skill_name, pr.job_role, count(*)::BIGINT AS postings, avg(pay.mid)::DOUBLE AS avg_midpoint
FROM pr JOIN pay USING (job_posting_sk) JOIN ps USING (job_posting_sk) GROUP BY 1, 2
""")

POSTING_CHURN_BY_WEEK_SQL = f"""
WITH p AS (SELECT job_posting_sk,
                  date_trunc('week', min(scraped_at) AT TIME ZONE 'UTC')::DATE AS fw,
                  date_trunc('week', max(scraped_at) AT TIME ZONE 'UTC')::DATE AS lw
           FROM job_history GROUP BY 1 HAVING min(scraped_at) IS NOT NULL),
pr AS (SELECT * FROM ({_POSTING_ROLES_SQL}) WHERE job_role <> 'Other'),
ev AS (SELECT fw AS week_start, job_role, 1 AS n, 0 AS g FROM p JOIN pr USING (job_posting_sk)
       UNION ALL SELECT lw, job_role, 0, 1 FROM p JOIN pr USING (job_posting_sk))
SELECT week_start, job_role, sum(n)::BIGINT AS new_postings, sum(g)::BIGINT AS last_seen_postings
FROM ev GROUP BY 1, 2
"""
