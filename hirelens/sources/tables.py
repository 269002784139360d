"""Access to the data set's Parquet tables.

A data set is a folder holding one ``<name>.parquet`` per table.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.session import new_run_dir

POSTING_TABLES = ("job_history", "raw_jobs", "job_responses", "ingest_runs",
                  "skill_lookup", "skill_exclusions")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the data set."""
    return spark.read.parquet(table_path(data_dir, name))


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables in a data set folder (its ``*.parquet`` entries),
    listed from the file system's metadata only."""
    from pyarrow import fs as pafs
    filesystem, root = pafs.FileSystem.from_uri(data_dir if "://" in data_dir
                                                else "file://" + data_dir)
    names = [info.base_name[: -len(".parquet")]
             for info in filesystem.get_file_info(pafs.FileSelector(root))
             if info.base_name.endswith(".parquet")]
    return sorted(names)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared workspace and read back: it
    is computed once, and a lost executor costs no earlier step."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
