"""From API responses to landed JSON files and the raw table.

1. ``repair_unicode``: lone UTF-16 surrogate escapes in a JSON text become
   U+FFFD, so the text parses to valid Unicode; valid pairs and escaped
   backslashes are kept.  One JVM regex pass per body.
2. ``stamp_envelopes``: successful responses whose repaired body is a JSON
   object get a fresh ``metadata`` block (ingest time, source, API name).
3. ``land_partitioned``: each document is written as one UTF-8 JSON file at
   ``raw/jobs/ingest_date=<date>/<query>_<yyyyMMdd_HHmmss>.json`` under a
   landing root.  Executors write their own documents (no data passes
   through the driver), via a temporary name and a rename, so a retried or
   speculative task leaves exactly one complete file.  The manifest of what
   was written is stored as Parquet beside the files and returned.
4. ``read_landing`` scans landed files into one row per document;
   ``bulk_load`` appends the files not loaded yet to the raw table;
   ``reconcile_manifest`` tells which files each ingestion run wrote that
   never reached the raw table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampType)

# A lone surrogate escape, found after skipping (possessively) everything that
# is not one: ordinary characters, other escapes (including an escaped
# backslash), non-surrogate \u escapes and valid high+low pairs.  \G makes
# each match start where the previous one ended, so skipped text is never
# re-read.  The replacement keeps group 1 and substitutes U+FFFD.
LONE_SURROGATE_REGEX = (
    r"\G((?:[^\\]++|\\[^u]|\\u(?![dD][89a-fA-F][0-9a-fA-F]{2})"
    r"|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})*+)"
    r"\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)
REPLACEMENT_CHAR = "�"

LANDING_PREFIX = "raw/jobs"
MANIFEST_DIR = "_manifest"


def repaired_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, LONE_SURROGATE_REGEX, "$1" + REPLACEMENT_CHAR)


def repair_unicode(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Replace lone surrogate escapes in ``json_col``; add a ``repaired`` flag."""
    fixed = repaired_text(json_col)
    return (df.withColumn("_fixed", fixed)
            .withColumn("repaired", F.col("_fixed") != F.col(json_col))
            .withColumn(json_col, F.col("_fixed")).drop("_fixed"))


def full_time(text: Column) -> Column:
    """The instant that a text names; NULL unless it begins with a whole date
    (a cast alone would complete a bare time with today's date)."""
    return F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast("timestamp"))


def iso_utc(col: str | Column) -> Column:
    """ISO-8601 text of an instant in UTC (session time zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def stamp_envelopes(responses: DataFrame, source: str, api_name: str,
                    body_col: str = "body", time_col: str = "fetched_at",
                    status_col: str = "status") -> DataFrame:
    """Successful responses whose repaired body is a JSON object, with
    ``payload`` = that object whose ``metadata`` key is replaced by
    {source_ingest_timestamp, source, api_name}; other keys are kept."""
    repaired = repair_unicode(responses.where(F.col(status_col) == 200), body_col)
    obj = F.try_variant_get(F.try_parse_json(F.col(body_col)), "$", "map<string,variant>")
    meta = F.to_variant_object(F.struct(iso_utc(time_col).alias("source_ingest_timestamp"),
                                        F.lit(source).alias("source"),
                                        F.lit(api_name).alias("api_name")))
    stamped = F.map_concat(F.map_filter(F.col("_obj"), lambda k, v: k != F.lit("metadata")),
                           F.create_map(F.lit("metadata"), meta))
    return (repaired.withColumn("_obj", obj).where(F.col("_obj").isNotNull())
            .withColumn("payload", F.to_json(stamped)).drop("_obj"))


def object_key(query: str | Column, ts: str | Column) -> Column:
    """raw/jobs/ingest_date=<UTC date>/<query lower-cased, spaces as _>_<yyyyMMdd_HHmmss>.json"""
    q = F.col(query) if isinstance(query, str) else query
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lit(f"{LANDING_PREFIX}/ingest_date="), F.date_format(t, "yyyy-MM-dd"),
                    F.lit("/"), F.replace(F.lower(q), F.lit(" "), F.lit("_")), F.lit("_"),
                    F.date_format(t, "yyyyMMdd_HHmmss"), F.lit(".json"))


MANIFEST_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("object_key", StringType()),
    StructField("ingest_date", DateType()),
    StructField("search_query", StringType()),
    StructField("source_ingest_timestamp", TimestampType()),
    StructField("repaired", BooleanType()),
])


def _filesystem(root: str):
    from pyarrow import fs as pafs
    if "://" in root and not root.startswith("file:"):
        return pafs.FileSystem.from_uri(root)
    path = root[len("file:"):] if root.startswith("file:") else root
    while path.startswith("//"):
        path = path[1:]
    return pafs.LocalFileSystem(), path


def _writer(root: str):
    """A mapInPandas function writing each row's payload to root/object_key.

    The returned function imports only the standard library and pyarrow and
    references nothing else of this package, so it is shipped to executors
    by value and runs where the package itself is not installed.
    """
    def write(batches):
        import posixpath
        import uuid as _uuid
        from pyarrow import fs as pafs
        if "://" in root and not root.startswith("file:"):
            filesystem, base = pafs.FileSystem.from_uri(root)
        else:
            base = root[len("file:"):] if root.startswith("file:") else root
            while base.startswith("//"):
                base = base[1:]
            filesystem = pafs.LocalFileSystem()
        for pdf in batches:
            for key, payload in zip(pdf["object_key"], pdf["payload"]):
                target = posixpath.join(base, key)
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                tmp = f"{target}.{_uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write(payload.encode("utf-8"))
                filesystem.move(tmp, target)
            yield pdf.drop(columns=["payload"])
    return write


def land_partitioned(envelopes: DataFrame, root: str, manifest_path: str | None = None,
                     id_col: str = "response_id", query_col: str = "search_query",
                     time_col: str = "fetched_at") -> DataFrame:
    """Write each envelope's payload as one JSON file under ``root`` and
    return the manifest (stored as Parquet, so the files are written once
    however often the result is used)."""
    rows = envelopes.select(
        F.col(id_col).cast("long").alias("response_id"),
        object_key(query_col, time_col).alias("object_key"),
        F.to_date(time_col).alias("ingest_date"),
        F.col(query_col).alias("search_query"),
        F.col(time_col).alias("source_ingest_timestamp"),
        F.col("repaired"), F.col("payload"))
    manifest = rows.mapInPandas(_writer(root), MANIFEST_SCHEMA)
    path = manifest_path or f"{root.rstrip('/')}/{MANIFEST_DIR}/{uuid.uuid4().hex}"
    # A given manifest path belongs to one stream batch; a re-executed batch
    # replaces its own earlier manifest, which keeps landing exactly-once.
    manifest.write.mode("overwrite").parquet(path)
    return envelopes.sparkSession.read.parquet(path)


def land_api_responses(responses: DataFrame, root: str, source: str, api_name: str) -> DataFrame:
    """Stamp successful responses and land them; returns the manifest."""
    return land_partitioned(stamp_envelopes(responses, source, api_name), root)


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _plain_root(root: str) -> str:
    import re
    stripped = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root)
    return stripped.rstrip("/") + "/"


def parse_documents(files: DataFrame, root: str, text_col: str = "value",
                    path_col: str = "_path") -> DataFrame:
    """One row per JSON document of each file: a top-level array gives one
    row per element.  ``file_name`` is the decoded path relative to ``root``."""
    # File paths are percent-encoded URIs; '+' is a literal there, so protect
    # it before decoding (URL decoding would turn it into a space).
    rel = F.url_decode(F.replace(_strip_scheme(F.col(path_col)), F.lit("+"), F.lit("%2B")))
    prefix = _plain_root(root)
    file_name = F.when(F.startswith(rel, F.lit(prefix)),
                       F.substring(rel, len(prefix) + 1, 1 << 30)).otherwise(rel)
    doc = F.try_parse_json(F.col(text_col))
    arr = F.try_variant_get(doc, "$", "array<variant>")
    parsed = (files.select(file_name.alias("file_name"), F.col(text_col).alias("_text"),
                           doc.alias("_doc"), arr.alias("_arr"))
              .where(F.col("_doc").isNotNull()))
    # One pass (no union), so the same code serves a file stream.
    docs = parsed.select("file_name", "_text", F.col("_arr").isNotNull().alias("_is_array"),
                         F.explode(F.coalesce(F.col("_arr"), F.array(F.col("_doc")))).alias("_d"))
    return docs.select(
        "file_name",
        full_time(F.try_variant_get("_d", "$.metadata.source_ingest_timestamp", "string"))
        .alias("source_ingest_timestamp"),
        F.when(F.col("_is_array"), F.to_json("_d")).otherwise(F.col("_text")).alias("raw_data"))


def landing_files(reader, root: str | list[str]) -> DataFrame:
    """Whole landed ``*.json`` files under a folder, or several for a batch (batch or stream reader)."""
    return (reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
            .text(root, wholetext=True)
            .select("value", F.col("_metadata.file_path").alias("_path")))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Scan landed ``*.json`` files (recursively) into one row per document."""
    return parse_documents(landing_files(spark.read, root), root)


RAW_SCHEMA = ("file_name string, source_ingest_timestamp timestamp, "
              "load_timestamp timestamp_ntz, raw_data string")


def raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw table at ``path``, created without rows if there is none yet."""
    spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def append_unloaded(docs: DataFrame, raw_path: str, loaded_at: dt.datetime | None = None,
                    loaded: DataFrame | None = None) -> dt.datetime:
    """Append the documents whose file the raw table does not hold yet; returns
    the load's time.  Every loader appends this way, so several can share a
    table, and a repeated load adds nothing."""
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    names = raw_table(docs.sparkSession, raw_path).select("file_name")
    if loaded is not None:
        names = names.unionByName(loaded.select("file_name"))
    unloaded(docs, names, loaded_at).write.mode("append").parquet(raw_path)
    return loaded_at


def unloaded(docs: DataFrame, names: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Rows for the raw table of documents whose ``file_name`` is not in ``names``."""
    return docs.join(names.distinct(), "file_name", "left_anti").select(
        "file_name", "source_ingest_timestamp",
        F.lit(loaded_at).cast("timestamp_ntz").alias("load_timestamp"), "raw_data")


def bulk_load(spark: SparkSession, landing_root: str, raw_path: str,
              loaded_at: dt.datetime | None = None, loaded: DataFrame | None = None) -> DataFrame:
    """Append landed documents whose file was never loaded to the raw table
    at ``raw_path``; returns the appended rows.

    ``loaded_at`` is the load's single time (UTC, default now); ``loaded`` is
    an optional further table of raw rows already loaded elsewhere, whose file
    names are skipped too.  Rerunning appends nothing.
    """
    loaded_at = append_unloaded(read_landing(spark, landing_root), raw_path, loaded_at, loaded)
    return (raw_table(spark, raw_path)
            .where(F.col("load_timestamp") == F.lit(loaded_at).cast("timestamp_ntz")))


def reconcile_manifest(runs: DataFrame, raw: DataFrame, run_col: str = "run_id",
                       objects_col: str = "objects") -> DataFrame:
    """Per run and distinct listed object key: whether the raw table has that
    file, and whether all of the run's objects are loaded."""
    listed = (runs.select(run_col, F.explode(objects_col).alias("object_key"))
              .where(F.col("object_key").isNotNull()).distinct())
    names = raw.select(F.col("file_name").alias("object_key")).distinct() \
        .withColumn("loaded", F.lit(True))
    marked = listed.join(names, "object_key", "left").select(
        run_col, "object_key", F.coalesce("loaded", F.lit(False)).alias("loaded"))
    # Completeness per run is an aggregate (combined map-side, so a run that
    # lists a large share of all files is not gathered on one task), joined
    # back to the run's files.
    complete = marked.groupBy(run_col).agg(F.bool_and("loaded").alias("run_complete"))
    return marked.join(complete, run_col)
