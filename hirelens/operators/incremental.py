"""Incremental maintenance of append-mostly tables.

* ``high_water_filter`` keeps source rows strictly newer than the target's
  newest timestamp (a scalar subquery, so the plan stays lazy).
* ``merge_upsert`` replaces target rows whose keys match an update and
  inserts the rest; keys compare NULL-safely, so replays are idempotent.
* ``align_columns`` / ``column_report`` describe additive schema evolution:
  new source columns are appended, none is dropped, and the target's name
  and type win when names differ only in case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField,
                               StructType)


def high_water_filter(source: DataFrame, target: DataFrame, source_ts: str,
                      target_ts: str) -> DataFrame:
    """Source rows with ``source_ts`` strictly after the target's maximum
    ``target_ts``.  When the target is empty or its maximum is NULL every
    source row is kept (first run)."""
    mark = target.select(F.max(target_ts)).scalar()
    return source.where(mark.isNull() | (F.col(source_ts) > mark))


def merge_upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows matching no update (repeats kept), plus every update.

    Columns are the target's followed by update-only columns; each side gets
    NULL where it lacks a column.  Updates must already be unique per key.
    """
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(renamed[f"_u_{k}"])
        cond = c if cond is None else (cond & c)
    kept = target.join(renamed, cond, "left_anti")
    return align_columns(kept, updates)


def align_columns(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Union by name over the superset of columns: target columns first (the
    target's name and type win on a case-insensitive match), then new update
    columns in update order.  Missing values are NULL."""
    tfields = {f.name.lower(): f for f in target.schema.fields}
    ufields = {f.name.lower(): f for f in updates.schema.fields}
    out_cols = [f.name for f in target.schema.fields] + \
        [f.name for f in updates.schema.fields if f.name.lower() not in tfields]

    def project(df: DataFrame, fields: dict) -> DataFrame:
        cols = []
        for name in out_cols:
            key = name.lower()
            dtype = tfields[key].dataType if key in tfields else ufields[key].dataType
            if key in fields:
                cols.append(F.col(fields[key].name).cast(dtype).alias(name))
            else:
                cols.append(F.lit(None).cast(dtype).alias(name))
        return df.select(*cols)

    return project(target, tfields).unionByName(project(updates, ufields))


REPORT_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("in_target", BooleanType(), False),
    StructField("in_updates", BooleanType(), False),
])


def column_report(spark: SparkSession, target: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per column of ``align_columns(target, updates)``: position,
    name, Spark type and which side has it.  Only schemas are read."""
    tnames = {f.name.lower() for f in target.schema.fields}
    unames = {f.name.lower() for f in updates.schema.fields}
    rows = []
    for f in target.schema.fields:
        rows.append((f.name, f.dataType.simpleString(), True, f.name.lower() in unames))
    for f in updates.schema.fields:
        if f.name.lower() not in tnames:
            rows.append((f.name, f.dataType.simpleString(), False, True))
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], REPORT_SCHEMA)
