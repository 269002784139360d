"""The fields of raw API documents, to notice what the provider adds, drops or retypes."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans.staging import PAYLOAD_KEYS
from hirelens.session import use_utc
from hirelens.sources.tables import read_table

JSON_TYPES = {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
STAGED_PATHS = ("parameters.query", *(f"data[].{key}" for key in PAYLOAD_KEYS))


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def document_fields(text: str | None) -> Counter:
    """How often each (path, type) occurs in a document; nothing unless it is a JSON object.

    Keys that an object repeats count each time.  Half a surrogate pair in a key becomes U+FFFD."""
    try:
        root = json.loads(text or "", object_pairs_hook=tuple, parse_int=float, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return Counter()
    found, open_values = Counter(), [("", root)] if isinstance(root, tuple) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, JSON_TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (tuple, list))]
    return Counter({(p.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), kind): n for (p, kind), n in found.items()})


def _fields_of_batches(batches):
    for batch in batches:
        rows = [(file, at, path, kind, n) for file, at, text in zip(batch["file_name"], batch["source_ingest_timestamp"], batch["raw_data"])
                for (path, kind), n in document_fields(text).items()]
        yield pd.DataFrame(rows, columns=["file_name", "seen", "path", "json_type", "n"])


def payload_fields(raw: DataFrame) -> DataFrame:
    """Each path and type in the documents with its occurrences, files, period of
    use and whether staging reads it.

    Documents are counted where they lie.  Counts are summed per file first, then
    per field, so a field of every document arrives as partial sums.
    """
    found = raw.select("file_name", "source_ingest_timestamp", "raw_data").mapInPandas(
        _fields_of_batches, "file_name string, seen timestamp, path string, json_type string, n long")
    per_file = found.groupBy("path", "json_type", "file_name").agg(F.sum("n").alias("n"), F.min("seen").alias("first"), F.max("seen").alias("last"))
    return (per_file.groupBy("path", "json_type")
            .agg(F.sum("n").alias("occurrences"), F.count("file_name").alias("files"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .withColumn("staged", F.col("path").isin(*STAGED_PATHS)))


def run_track_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of all raw documents."""
    use_utc(spark)
    return payload_fields(read_table(spark, data_dir, "raw_jobs"))


# Reference SQL (DuckDB); for keys of letters, digits, _ and -.
TRACK_PAYLOAD_FIELDS_SQL = f"""
WITH docs AS (SELECT file_name, source_ingest_timestamp AS seen, raw_data FROM raw_jobs WHERE json_valid(raw_data) AND json_type(raw_data) = 'OBJECT'),
found AS (
  SELECT file_name, seen, regexp_replace(replace(substr(fullkey, 3), '"', ''), '\\[[0-9]+\\]', '[]', 'g') AS path,
         CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type) WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type
  FROM docs, json_tree(raw_data) WHERE fullkey <> '$')
SELECT path, json_type, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files, min(seen) AS first_seen, max(seen) AS last_seen,
       path IN ({", ".join(f"'{p}'" for p in STAGED_PATHS)}) AS staged
FROM found GROUP BY path, json_type
"""
