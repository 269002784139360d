"""Curated lookup tables kept as CSV files (seeds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hirelens.sources.publish import publish_tables, read_published

# Typed schemas of the two curated tables.
TAXONOMY_SCHEMA = StructType([StructField(n, StringType()) for n in
                              ("skill_category", "skill_name", "match_text", "match_type")])
EXCLUSIONS_SCHEMA = StructType([StructField(n, StringType()) for n in
                                ("skill_name", "exclusion_regex")])


def _csv_rows(names: list[str]):
    """A mapInPandas function from whole CSV files to rows of text with the
    named columns.  It imports what it needs itself, so executors can run it
    without this package."""
    def rows(files):
        import csv
        import io
        import pandas as pd
        csv.field_size_limit(1 << 30)
        for batch in files:
            for text in batch["value"]:
                lines = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
                header = [name.strip().lower() for name in next(lines, [])]
                places = [header.index(name.lower()) if name.lower() in header else len(header) for name in names]
                yield pd.DataFrame([[line[at] or None if at < len(line) else None for at in places] for line in lines if line],
                                   columns=names, dtype=object)
    return rows


def load_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file with a header row as a typed table.

    Header names are matched to the schema after trimming surrounding spaces
    (a hand-edited header may carry a trailing one); columns are taken by
    name, so their order in the file does not matter, and one that the file
    lacks is NULL.  Quoted values may hold commas, line breaks of any kind,
    doubled quotes and backslashes, and come back as they are; Spark's own
    reader would unify line breaks.  Such files do not tell missing from empty
    text: both are NULL.  Values are cast to the schema's types.
    """
    names = schema.fieldNames()
    texts = StructType([StructField(name, StringType()) for name in names])
    rows = spark.read.text(path, wholetext=True).mapInPandas(_csv_rows(names), texts)
    return rows.select(*[F.col(f"`{field.name}`").cast(field.dataType).alias(field.name) for field in schema.fields])


def publish_seeds(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Load the taxonomy and the exclusions from ``skill_lookup.csv`` and
    ``skill_exclusions.csv`` in ``folder`` and publish both under ``root``, each
    replacing its version before; returns them as published."""
    schemas = {"skill_lookup": TAXONOMY_SCHEMA, "skill_exclusions": EXCLUSIONS_SCHEMA}
    publish_tables({name: load_seed(spark, f"{folder.rstrip('/')}/{name}.csv", schema) for name, schema in schemas.items()}, root)
    return {name: read_published(spark, root, name) for name in schemas}
