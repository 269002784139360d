"""Window-style operators: first row per key and per-key lifecycle columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """Keep the first row of each partition under ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a ``WindowGroupLimit``:
    each map task keeps only its top row per key before the shuffle, so a key
    holding a large share of the rows does not pile up on one reducer.
    Keys compare NULL-equal, as window partitions do.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def snapshot_lifecycle(df: DataFrame, key: str = "job_posting_sk", ts: str = "scraped_at",
                       first_col: str = "first_seen_date", last_col: str = "last_seen_date",
                       active_col: str = "is_active") -> DataFrame:
    """Add the key's first and last UTC date of ``ts`` and an active flag.

    ``is_active`` is true on rows whose ``ts`` equals the key's latest ``ts``
    (ties all active; a NULL ``ts`` is inactive).  The per-key bounds come
    from an aggregate (map-side combined, so skewed keys stay cheap) joined
    back on the key; adaptive execution splits a skewed join partition.
    """
    bounds = (df.groupBy(key)
              .agg(F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts")))
    joined = df.join(bounds.withColumnRenamed(key, "_bkey"),
                     df[key].eqNullSafe(F.col("_bkey")), "left")
    return (joined
            .withColumn(first_col, F.to_date("_first_ts"))
            .withColumn(last_col, F.to_date("_last_ts"))
            .withColumn(active_col, F.coalesce(F.col(ts) == F.col("_last_ts"), F.lit(False)))
            .drop("_bkey", "_first_ts", "_last_ts"))
