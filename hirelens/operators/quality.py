"""Data-quality checks.  Each returns a DataFrame of violations: empty means
the check passes.  A predicate that evaluates to NULL is not a violation
unless a check says so.  ``by`` lists optional grouping columns.

Checks that need a global order (ranges that must not overlap, sequences
that must step evenly) avoid a single-task window: rows are range-partitioned
on the order columns, the window runs per range, and each range's edge row is
stitched to its neighbouring range through a per-range summary whose size is
the number of ranges (see ``with_neighbor``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import ensure_checkpoint_dir


def _cols(cols) -> list:
    return [cols] if isinstance(cols, str) else list(cols or [])


def check_not_null(df: DataFrame, col: str, carry=None) -> DataFrame:
    out = df.where(F.col(col).isNull())
    return out.select(*_cols(carry)) if carry else out


def check_unique(df: DataFrame, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.col(col).alias("unique_field"), "n_records"))


def check_unique_combination(df: DataFrame, cols) -> DataFrame:
    return (df.groupBy(*_cols(cols)).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_relationships_where(child: DataFrame, col: str, parent: DataFrame, field: str,
                              from_condition: str | Column = "1 = 1",
                              to_condition: str | Column = "1 = 1") -> DataFrame:
    fc = F.expr(from_condition) if isinstance(from_condition, str) else from_condition
    tc = F.expr(to_condition) if isinstance(to_condition, str) else to_condition
    return check_relationships(child.where(fc), col, parent.where(tc), field)


def check_dimension_covers(source: DataFrame, dim: DataFrame, cols, normalize=None) -> DataFrame:
    """Distinct (normalized) source combinations that no dimension row equals."""
    cols = _cols(cols)
    norm = normalize or (lambda c: F.col(c))
    src = source.select(*[norm(c).alias(c) for c in cols]).distinct()
    d = dim.select(*[norm(c).alias(f"_d_{c}") for c in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_d_{c}"))
        cond = e if cond is None else (cond & e)
    return src.join(d, cond, "left_anti")


def check_grain_count(source: DataFrame, grain, fact: DataFrame) -> DataFrame:
    """One row (expected_count, actual_count) when the number of distinct
    grains (NULLs equal) differs from the fact's row count.  Both counts come
    from one aggregate over a union, so no join is needed."""
    groups = source.select(*_cols(grain)).distinct().select(F.lit(1).alias("_e"), F.lit(0).alias("_a"))
    facts = fact.select(F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    counts = groups.unionByName(facts).agg(
        F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("expected_count"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("actual_count"))
    return counts.where(F.col("expected_count") != F.col("actual_count"))


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True, carry=None) -> DataFrame:
    c = F.col(col)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < F.lit(min_value)) if inclusive else (c <= F.lit(min_value)))
    if max_value is not None:
        bad = bad | ((c > F.lit(max_value)) if inclusive else (c >= F.lit(max_value)))
    out = df.where(F.coalesce(bad, F.lit(False)))
    return out.select(*_cols(carry)) if carry else out


def check_at_least_one(df: DataFrame, col: str, by=None) -> DataFrame:
    by = _cols(by)
    if not by:
        # Ungrouped: one row (count 0) when no value is set, also for an empty table.
        return (df.agg(F.count(col).alias("_n")).where(F.col("_n") == 0)
                .select(F.col("_n").alias(f"count_{col}")))
    return (df.groupBy(*by).agg(F.count(col).alias("_n"))
            .where(F.col("_n") == 0).select(*by))


def _counts(df: DataFrame, by, name: str) -> DataFrame:
    return df.groupBy(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(_cols(by))]) \
        .agg(F.count("*").alias(name))


def check_cardinality_equality(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """(value, num_rows) pairs present on exactly one side; NULL is a value."""
    ca = a.groupBy(F.col(col_a).alias("value")).agg(F.count("*").alias("num_rows"))
    cb = b.groupBy(F.col(col_b).alias("value")).agg(F.count("*").alias("num_rows"))
    return ca.subtract(cb).unionByName(cb.subtract(ca))


def _paired_counts(a: DataFrame, by_a, b: DataFrame, by_b, out_names) -> DataFrame:
    ga, gb = _cols(by_a), _cols(by_b)
    ca = a.groupBy(*[F.col(c).alias(f"_ka{i}") for i, c in enumerate(ga)]).agg(F.count("*").alias("count_a"))
    cb = b.groupBy(*[F.col(c).alias(f"_kb{i}") for i, c in enumerate(gb)]).agg(F.count("*").alias("count_b"))
    cond = None
    for i in range(len(ga)):
        e = F.col(f"_ka{i}").eqNullSafe(F.col(f"_kb{i}"))
        cond = e if cond is None else (cond & e)
    if cond is None:
        cond = F.lit(True)
    joined = ca.join(cb, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"_ka{i}"), F.col(f"_kb{i}")).alias(out_names[i]) for i in range(len(ga))],
        F.coalesce("count_a", F.lit(0)).cast("long").alias("count_a"),
        F.coalesce("count_b", F.lit(0)).cast("long").alias("count_b"))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by_a=None, by_b=None,
                         out_names=None) -> DataFrame:
    """Groups (matched NULL-safely, missing = 0 rows) whose counts differ,
    with ``difference`` = |count_a - count_b|.  Score: sum of differences."""
    by_a = _cols(by_a)
    by_b = _cols(by_b) or by_a
    names = list(out_names or by_a)
    if not by_a:
        ca = a.agg(F.count("*").alias("count_a"))
        cb = b.agg(F.count("*").alias("count_b"))
        both = ca.unionByName(cb, allowMissingColumns=True).agg(
            F.coalesce(F.max("count_a"), F.lit(0)).cast("long").alias("count_a"),
            F.coalesce(F.max("count_b"), F.lit(0)).cast("long").alias("count_b"))
    else:
        both = _paired_counts(a, by_a, b, by_b, names)
    return (both.where(F.col("count_a") != F.col("count_b"))
            .withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, by_a=None, by_b=None,
                          out_names=None) -> DataFrame:
    """Groups where a is not strictly smaller than b; ``excess`` is the
    difference, or 1 when equal.  Score: sum of excess."""
    by_a = _cols(by_a)
    by_b = _cols(by_b) or by_a
    names = list(out_names or by_a)
    both = _paired_counts(a, by_a, b, by_b, names)
    return (both.where(F.col("count_a") >= F.col("count_b"))
            .withColumn("excess", F.when(F.col("count_a") == F.col("count_b"), F.lit(1).cast("long"))
                        .otherwise(F.col("count_a") - F.col("count_b"))))


def check_equality(a: DataFrame, b: DataFrame, compare_columns=None, precision: int | None = None,
                   exclude_columns=None) -> DataFrame:
    """Symmetric set difference tagged ``which_diff``; repeats are ignored.
    Doubles are rounded to ``precision`` places first when given.  All columns
    but ``exclude_columns`` are compared unless ``compare_columns`` lists them."""
    left_out = {c.lower() for c in _cols(exclude_columns)}
    cols = _cols(compare_columns) or [c for c in a.columns if c.lower() not in left_out]
    if not compare_columns and {c.lower() for c in a.columns} - left_out != {c.lower() for c in b.columns} - left_out:
        raise ValueError("tables have different columns; list the columns to compare")

    def prep(df):
        out = []
        for c in cols:
            dtype = {name.lower(): kind for name, kind in df.dtypes}[c.lower()]
            col = F.col(c)
            if precision is not None and dtype in ("double", "float") or (
                    precision is not None and dtype.startswith("decimal")):
                col = F.round(col, precision)
            out.append(col.alias(c))
        return df.select(*out).distinct()

    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).withColumn("which_diff", F.lit("a_minus_b"))
            .unionByName(pb.subtract(pa).withColumn("which_diff", F.lit("b_minus_a"))))


def check_expression(df: DataFrame, expression: str | Column, carry=None) -> DataFrame:
    cond = F.expr(expression) if isinstance(expression, str) else expression
    out = df.where(cond == F.lit(False))
    return out.select(*_cols(carry)) if carry else out


def check_not_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    return df.where(F.col(col).isin(list(values))).select(F.col(col).alias("value")).distinct()


def check_not_constant(df: DataFrame, col: str, by=None) -> DataFrame:
    by = _cols(by)
    out = df.groupBy(*by).agg(F.countDistinct(col).alias("_n")).where(F.col("_n") == 1)
    return out.select(*by) if by else out


def check_not_empty_string(df: DataFrame, col: str, trim: bool = True, carry=None) -> DataFrame:
    c = F.trim(F.col(col)) if trim else F.col(col)
    out = df.where(c == F.lit(""))
    return out.select(*_cols(carry)) if carry else out


def check_not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                              by=None) -> DataFrame:
    by = _cols(by)
    g = df.groupBy(*by) if by else df.groupBy()
    prop = F.try_divide(F.count(col).cast("double"), F.count("*").cast("double"))
    return (g.agg(prop.alias("not_null_proportion"))
            .where((F.col("not_null_proportion") < at_least) | (F.col("not_null_proportion") > at_most)))


def check_recency(df: DataFrame, col: str, datepart: str, interval: int, as_of,
                  ignore_time: bool = False, by=None) -> DataFrame:
    """Groups whose latest value is NULL or older than ``as_of`` minus the
    interval.  ``as_of`` is a fixed instant (a parameter, not the clock)."""
    by = _cols(by)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), F.lit(as_of).cast("timestamp"))
    latest = F.max(col)
    if ignore_time:
        threshold = F.to_date(threshold)
        latest = F.to_date(latest)
    g = df.groupBy(*by) if by else df.groupBy()
    out = g.agg(latest.alias("most_recent")).withColumn("threshold", threshold)
    return out.where(F.col("most_recent").isNull() | (F.col("most_recent") < F.col("threshold")))


def with_neighbor(df: DataFrame, order: list[Column], values: list[str], direction: str,
                  partition_by=None, ranges: int | None = None) -> DataFrame:
    """Add the next (``lead``) or previous (``lag``) row's ``values`` under a
    total order within each ``partition_by`` group (or the whole table), as
    ``next_<v>`` / ``previous_<v>`` columns.

    Instead of one task per group (or one task for the whole table), rows
    are range-partitioned on (group, order), so a large group spans several
    ranges.  The window runs within each (range, group) block; a row at the
    edge of its block takes its neighbour from the adjacent non-empty range's
    edge row when that row belongs to the same group.  The edges form a
    summary with one row per range, so stitching them is cheap.
    """
    prefix = "next_" if direction == "next" else "previous_"
    fn = F.lead if direction == "next" else F.lag
    by = _cols(partition_by)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order_all = [F.col(b).asc() for b in by] + list(order)
    ensure_checkpoint_dir(df.sparkSession)
    # Range limits come from a sample, so the ranges are computed once and kept:
    # the rows and the edges below must agree on them.
    ranged = df.repartitionByRange(n, *order_all).withColumn("_range", F.spark_partition_id()).checkpoint()
    block = Window.partitionBy("_range", *by).orderBy(*order)
    inner = ranged.select("*", *[fn(v).over(block).alias(f"_in_{v}") for v in values],
                          F.row_number().over(block).alias("_pos"),
                          F.count("*").over(Window.partitionBy("_range", *by)).alias("_size"),
                          F.row_number().over(Window.partitionBy("_range").orderBy(*order_all))
                          .alias("_rpos"),
                          F.count("*").over(Window.partitionBy("_range")).alias("_rsize"))
    # The row a neighbouring range offers: its first row (for rows looking
    # forward) or its last row (for rows looking back).
    offered = F.lit(1) if direction == "next" else F.col("_rsize")
    edges = (inner.where(F.col("_rpos") == offered)
             .select("_range", *[F.col(b).alias(f"_eg_{b}") for b in by],
                     *[F.col(v).alias(f"_edge_{v}") for v in values]))
    # One row per range: a bounded summary; the window over it is tiny.
    rw = Window.orderBy("_range")
    adj = F.lead if direction == "next" else F.lag
    stitched = edges.select(
        F.col("_range").alias("_r"),
        *[adj(f"_eg_{b}").over(rw).alias(f"_ag_{b}") for b in by],
        *[adj(f"_edge_{v}").over(rw).alias(f"_adj_{v}") for v in values])
    at_edge = F.col("_pos") == (F.col("_size") if direction == "next" else F.lit(1))
    same_group = F.lit(True)
    for b in by:
        same_group = same_group & F.col(b).eqNullSafe(F.col(f"_ag_{b}"))
    joined = inner.join(F.broadcast(stitched), inner["_range"] == stitched["_r"], "left")
    return joined.select(
        *df.columns,
        *[F.when(at_edge, F.when(same_group, F.col(f"_adj_{v}")))
          .otherwise(F.col(f"_in_{v}")).alias(prefix + v) for v in values])


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by=None,
                           gaps: str = "allowed", zero_length: bool = False,
                           tiebreak=None) -> DataFrame:
    """Ranges failing lower < upper (<= with ``zero_length``) or whose upper
    is not <= ('allowed'), = ('not_allowed') or < ('required') the next
    range's lower.  NULL bounds fail; the last range skips the second test."""
    order = [F.col(lower).asc(), F.col(upper).asc_nulls_last()] + \
        [F.col(c).asc() for c in _cols(tiebreak)]
    with_next = with_neighbor(df, order, [lower], "next", partition_by)
    nxt = F.col(f"next_{lower}")
    lo, hi = F.col(lower), F.col(upper)
    valid = (lo <= hi) if zero_length else (lo < hi)
    fits = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    bad = (lo.isNull() | hi.isNull() | ~F.coalesce(valid, F.lit(False))
           | (nxt.isNotNull() & ~F.coalesce(fits, F.lit(False))))
    return with_next.where(bad)


def check_sequential(df: DataFrame, col: str, interval=1, datepart: str | None = None,
                     by=None) -> DataFrame:
    """Rows whose value is not the previous value plus the step; the first row
    passes and a repeated value fails."""
    with_prev = with_neighbor(df, [F.col(col).asc()], [col], "previous", by)
    prev = F.col(f"previous_{col}")
    expected = (F.timestamp_add(datepart.upper(), F.lit(interval), prev) if datepart
                else prev + F.lit(interval))
    return with_prev.where(prev.isNotNull() & ~F.coalesce(F.col(col) == expected, F.lit(False)))
