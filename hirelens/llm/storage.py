"""Intermediate results as tables in the shared work folder.

Reading a written table back cuts the lineage: a lost executor costs the tasks
that run at that time, not the steps before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelens.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the workspace and return it as read from there."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
