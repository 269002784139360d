"""Generic reshaping operators: projections, null handling, measures,
histograms, URL and distance columns, pivots, unions and generated tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelens.functions.numeric import KM_PER_MILE, haversine_miles, width_bucket


def select_star(df: DataFrame, exclude=(), prefix: str = "", suffix: str = "",
                rename: dict | None = None) -> DataFrame:
    """All columns except ``exclude`` (matched without case), in table order,
    with a prefix and suffix; ``rename`` (old -> new) wins over both."""
    drop = {c.lower() for c in exclude}
    rename = {k.lower(): v for k, v in (rename or {}).items()}
    cols = []
    for c in df.columns:
        if c.lower() in drop:
            continue
        cols.append(F.col(c).alias(rename.get(c.lower(), f"{prefix}{c}{suffix}")))
    return df.select(*cols)


def normalize_labels(df: DataFrame, cols, default: str = "Unknown") -> DataFrame:
    """Replace each listed column by its normalized label: NULL becomes
    ``default``, then upper case, then surrounding spaces are removed."""
    from hirelens.functions.labels import normalize_label
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.withColumns({c: normalize_label(c, default) for c in cols})


def classify_roles(df: DataFrame, col: str, rules=None, default: str | None = None,
                   out: str = "job_role") -> DataFrame:
    """Add ``out``: the first rule whose substring occurs in the lower-cased
    ``col`` (rules are (label, substrings) pairs in order), else ``default``."""
    from hirelens.functions.labels import OTHER_ROLE, ROLE_RULES, classify_role
    return df.withColumn(out, classify_role(col, rules or ROLE_RULES,
                                            OTHER_ROLE if default is None else default))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; no trimming."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def null_safe_sum(*cols: str) -> Column:
    out = None
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0))
        out = v if out is None else out + v
    return out


def null_safe_difference(*cols: str) -> Column:
    out = None
    for c in cols:
        v = F.coalesce(F.col(c), F.lit(0))
        out = v if out is None else out - v
    return out


def null_safe_ratio(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double; NULL for a NULL operand or a zero
    denominator (never an error)."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))


def null_safe_measures(df: DataFrame, add: dict | None = None, subtract: dict | None = None,
                       divide: dict | None = None, keep=None) -> DataFrame:
    """Derive measures: ``add``/``subtract`` map an output name to the columns
    folded left to right with NULL as 0; ``divide`` maps a name to a
    (numerator, denominator) pair."""
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    for name, parts in (add or {}).items():
        cols.append(null_safe_sum(*parts).alias(name))
    for name, parts in (subtract or {}).items():
        cols.append(null_safe_difference(*parts).alias(name))
    for name, (num, den) in (divide or {}).items():
        cols.append(null_safe_ratio(num, den).alias(name))
    return df.select(*cols)


def bucket_histogram(df: DataFrame, col: str, lo: float, hi: float, n: int) -> DataFrame:
    """Row counts per equal-width bucket (1..n over [lo, hi), 0 below, n + 1
    from hi up); NULL values are skipped.  Counts are partial-aggregated."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(width_bucket(col, lo, hi, n).alias("bucket"))
            .agg(F.count("*").alias("row_count")))


def url_host(col: str | Column) -> Column:
    """Host by plain string rules: drop 'android-app://', 'http://' and
    'https://' everywhere, then keep the text before the first '/' and '?'."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.replace(F.replace(F.replace(c, F.lit("android-app://"), F.lit("")),
                            F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(col: str | Column) -> Column:
    """Path without the leading slash, cut at the first '?'; a link without
    '/' or '?' comes back whole (a bare host is its own path)."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.replace(F.replace(c, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    slash, qmark = F.instr(s, "/"), F.instr(s, "?")
    p = F.when(slash > 0, slash).when(qmark > 0, qmark - 1).otherwise(F.lit(-1))
    return F.split_part(F.right(s, F.length(s) - p), F.lit("?"), F.lit(1))


def url_parameter(col: str | Column, name: str) -> Column:
    """Value after the first '<name>=' up to the next one, cut at '&'; NULL
    when empty or absent.  Not decoded; a name also matches as a suffix of a
    longer one ('ref' in 'xref=')."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.split_part(F.split_part(c, F.lit(f"{name}="), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(v, F.lit(""))


def url_breakdown(df: DataFrame, col: str, params=()) -> DataFrame:
    """Distinct non-NULL links with host, path and the named parameters."""
    links = df.select(col).where(F.col(col).isNotNull()).distinct()
    return links.select(col, url_host(col).alias("host"), url_path(col).alias("path"),
                        *[url_parameter(col, p).alias(p) for p in params])


def geo_distance(df: DataFrame, lat1: str, lon1: str, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance column in miles (``mi``) or kilometres (``km``)."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    to_col = (lambda v: F.lit(v) if isinstance(v, (int, float)) else F.col(v))
    miles = haversine_miles(F.col(lat1), F.col(lon1), to_col(lat2), to_col(lon2))
    return miles if unit == "mi" else miles * F.lit(KM_PER_MILE)


def pivot_values(df: DataFrame, by, col: str, values, agg: str = "sum", cmp: str = "=",
                 then_value=1, else_value=0, prefix: str = "", suffix: str = "",
                 distinct: bool = False) -> DataFrame:
    """One conditional aggregate per listed value, e.g. counts of each
    category per group; absent pairs give ``else_value`` (0), never NULL.
    The value list is fixed, so no pass over the data discovers it."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
           ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b}
    fn = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}[agg]
    by = [by] if isinstance(by, str) else list(by)
    aggs = []
    for v in values:
        cond = ops[cmp](F.col(col), F.lit(v))
        expr = F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))
        if distinct and agg == "sum":
            a = F.sum_distinct(expr)
        elif distinct and agg == "count":
            a = F.count_distinct(expr)
        else:
            a = fn(expr)
        if agg in ("sum", "count"):
            a = a.cast("long")
        aggs.append(a.alias(f"{prefix}{v}{suffix}"))
    return df.groupBy(*by).agg(*aggs)


def unpivot_columns(df: DataFrame, keep, remove=(), cast_to: str = "string",
                    field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Columns not kept (and not removed) become (name, value) rows of one
    type; NULL values still give a row.  Booleans become 'true'/'false'."""
    keep = [keep] if isinstance(keep, str) else list(keep)
    drop = set(remove)
    values = [c for c in df.columns if c not in keep and c not in drop]
    casted = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(keep, values, field_name, value_name)


def top_values(df: DataFrame, col: str, max_records: int | None = None, where=None,
               order_by: str = "count") -> DataFrame:
    """Distinct values with their row counts, most frequent first (ties by
    value, NULL first), optionally filtered and limited.  The counts are a
    partial aggregate; the limit is the report's own size."""
    src = df.where(F.expr(where) if isinstance(where, str) else where) if where is not None else df
    counts = src.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("row_count"))
    if order_by == "count":
        out = counts.orderBy(F.desc("row_count"), F.col("value").asc_nulls_first())
    else:
        out = counts.orderBy(F.col("value").asc_nulls_first())
    return out.limit(max_records) if max_records else out


def union_relations(relations: dict, column_override: dict | None = None, include=None,
                    exclude=None, source_column: str | None = "source_relation",
                    where: str | None = None) -> DataFrame:
    """UNION ALL by name over the superset of columns (first type seen wins
    unless overridden); missing columns are NULL; optional source column and
    per-input filter.  ``include`` and ``exclude`` are exclusive."""
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include} if include else None
    exc = {c.lower() for c in exclude} if exclude else set()
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order, types = [], {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc is not None and key not in inc) or key in exc:
                continue
            if key not in types:
                order.append(f.name)
                types[key] = override.get(key, f.dataType)
    out = None
    for name, df in relations.items():
        have = {f.name.lower(): f.name for f in df.schema.fields}
        src = df.where(F.expr(where)) if where else df
        cols = [(F.col(have[c.lower()]) if c.lower() in have else F.lit(None))
                .cast(types[c.lower()]).alias(c) for c in order]
        if source_column:
            cols.append(F.lit(name).alias(source_column))
        part = src.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def like_to_regex(pattern: str) -> str:
    """SQL LIKE pattern ('%' any text, '_' one character) as a regex."""
    parts = []
    for ch in pattern:
        parts.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(parts) + "$"


def union_by_pattern(tables: dict, table_pattern: str, exclude=(),
                     source_column: str = "source_relation") -> DataFrame:
    """Union (by name) every table whose name matches the LIKE pattern
    case-insensitively, except the excluded ones."""
    rx = re.compile(like_to_regex(table_pattern), re.IGNORECASE)
    skip = {e.lower() for e in exclude}
    chosen = {n: df for n, df in sorted(tables.items())
              if rx.match(n) and n.lower() not in skip}
    if not chosen:
        raise ValueError(f"no table matches {table_pattern!r}")
    return union_relations(chosen, source_column=source_column)


def catalog_tables(spark: SparkSession, database: str | None = None) -> dict:
    """Tables and views of a catalog database by name, for ``union_by_pattern``."""
    out = {}
    for t in spark.catalog.listTables(database):
        qualified = t.name if t.isTemporary or not t.namespace else \
            ".".join([*t.namespace, t.name])
        out[t.name] = spark.table(qualified)
    return out


def generate_series(spark: SparkSession, n: int) -> DataFrame:
    """``generated_number`` 1..n; a non-positive or missing n is an error."""
    if n is None or n < 1:
        raise ValueError(f"generate_series needs a positive n, got {n!r}")
    return spark.range(1, int(n) + 1).select(F.col("id").alias("generated_number"))


def date_spine_between(start: Column, end: Column, name: str = "date_day") -> Column:
    """Days from ``start`` up to but excluding ``end`` (empty when end <= start)."""
    return F.explode(F.when(start < end, F.sequence(start, F.date_sub(end, 1)))
                     .otherwise(F.array().cast("array<date>"))).alias(name)


def date_spine(spark: SparkSession, datepart: str, start: str, end: str) -> DataFrame:
    """``date_<datepart>``: start plus i units, end excluded.  The count of
    units counts unit boundaries, so both ends are truncated for it."""
    unit = datepart.upper()
    bounds = spark.range(1).select(F.date_trunc(unit, F.lit(start).cast("timestamp")).alias("s"),
                                   F.date_trunc(unit, F.lit(end).cast("timestamp")).alias("e"))
    row = bounds.select(F.lit(start).cast("timestamp").alias("s"), F.timestamp_diff(unit, "s", "e").alias("n")).first()
    return spark.range(max(int(row["n"] or 0), 0)).select(
        F.timestamp_add(unit, F.col("id"), F.lit(row["s"])).alias(f"date_{datepart.lower()}"))
