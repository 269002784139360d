"""Publishing tables and views.

``publish_tables`` writes a table as a new version folder and then moves a
small ``_CURRENT`` pointer to it; readers resolve the pointer, so a run that
fails part-way leaves the previous version readable, and a published version
is replaced as a whole.  A version may consist of several folders:
``publish_rows`` writes only the new rows and points to the folders before and
theirs, so a growing table is extended in one step and never half.  Old
versions stay for readers that still use them; ``unused_folders`` lists what
can be removed.  ``materialize`` offers the two plain forms: a session view, or
a catalog table replaced in full.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(root: str):
    from hirelens.sources.landing import _filesystem
    return _filesystem(root)


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new, not yet current version; returns its folder."""
    version = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{name}/v={version}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def set_current(root: str, name: str, *version_paths: str) -> None:
    """Point ``name`` at the given folders (write a temp file, then rename)."""
    filesystem, base = _fs(f"{root.rstrip('/')}/{name}")
    target = f"{base}/{POINTER}"
    tmp = f"{target}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write("\n".join(path.rsplit("/", 1)[-1] for path in version_paths).encode("utf-8"))
    filesystem.move(tmp, target)


def current_paths(root: str, name: str) -> list[str]:
    """The folders of the current version, oldest first; none before the first."""
    filesystem, base = _fs(f"{root.rstrip('/')}/{name}")
    try:
        with filesystem.open_input_stream(f"{base}/{POINTER}") as f:
            folders = f.read().decode("utf-8").split()
    except FileNotFoundError:
        return []
    return [f"{root.rstrip('/')}/{name}/{folder}" for folder in folders]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version; columns that a folder lacks are NULL there."""
    paths = current_paths(root, name)
    if not paths:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [spark.read.parquet(p) for p in paths])


def publish_rows(df: DataFrame, root: str, name: str) -> bool:
    """Extend the published table by ``df``; false if ``df`` has no rows.

    Only the new rows are written, and readers see all of them or none.  One
    writer at a time."""
    path = write_version(df, root, name)
    if df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        return False
    set_current(root, name, *current_paths(root, name), path)
    return True


def unused_folders(root: str, name: str) -> list[str]:
    """Folders of ``name`` that the current version does not use: old versions
    and those of failed runs.  Whoever runs the warehouse can remove them once
    no reader or writer uses them."""
    filesystem, base = _fs(f"{root.rstrip('/')}/{name}")
    used = {path.rsplit("/", 1)[-1] for path in current_paths(root, name)}
    return sorted(f"{root.rstrip('/')}/{name}/{info.base_name}" for info in filesystem.get_file_info(FileSelector(base, allow_not_found=True))
                  if info.base_name.startswith("v=") and info.base_name not in used)


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table's new version first, then switch all pointers, so
    a failure while writing publishes nothing."""
    written = {name: write_version(df, root, name) for name, df in tables.items()}
    for name, path in written.items():
        set_current(root, name, path)
    return written


def materialize(df: DataFrame, name: str, kind: str = "view", layer: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view or a fully replaced catalog table;
    ``layer`` is the schema (database) of a table."""
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError("kind must be 'view' or 'table'")
    full = f"{layer}.{name}" if layer else name
    if layer:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    df.write.mode("overwrite").saveAsTable(full)
    return spark.table(full)
