"""Places of regular-expression matches as column expressions, without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(values: Column) -> Column:
    """The sum up to and with each element, in log2(size) passes over the array."""
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.size(values))), F.lit(0)).cast("int"))
    return F.aggregate(passes, values, lambda sums, j: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.pow(F.lit(2), j).cast("int")), F.lit(0).cast("long"))))


def find_all(text: Column, pattern: Column, group: int = 0, measure: Callable[[Column], Column] = F.length) -> Column:
    """All matches from left to right: structs of start, end (exclusive), match and value (the group).

    Places count code points, or what else ``measure`` counts in a piece of text.
    The pattern must not match the empty string. Null text gives null.
    """
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"), F.split(text, pattern, -1).alias("between"))

    def places(f: Column) -> Column:
        ends = running_sums(F.transform(f["match"], lambda m, i: (measure(F.get(f["between"], i)) + measure(m)).cast("long")))
        return bound(ends, lambda e: F.transform(f["match"], lambda m, i: F.struct(
            (F.get(e, i) - measure(m)).alias("start"), F.get(e, i).alias("end"), m.alias("match"), F.get(f["value"], i).alias("value"))))

    return F.when(text.isNotNull(), bound(found, places))


def replace_all(text: Column, pattern: Column, change: Callable[[Column], Column]) -> Column:
    """The text with every match replaced by ``change(match)``."""
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("between"))
    return bound(found, lambda f: F.concat(F.array_join(F.transform(f["match"], lambda m, i: F.concat(F.get(f["between"], i), change(m))), ""), F.element_at(f["between"], -1)))
