"""hirelens: job-posting ELT and analytics as Spark DataFrame jobs.

The package turns API responses about job postings into landed JSON files, a
raw table, a deduplicated incremental posting history and a star schema, and
reports skill demand, posting counts and remote share by role.  Every step is
a function from DataFrames to a DataFrame, so Catalyst plans each job as a
whole and the same code runs on a laptop or a large cluster.

Layout:
    functions/  column expressions (hash keys, label rules, regex helpers)
    sources/    table reading, landing files, raw loads, publishing tables
    operators/  generic table operators and data-quality checks
    plans/      the posting pipeline: staging, history, star schema, analyses
    streaming/  Structured Streaming versions of the ingest and history jobs
"""

__version__ = "0.1.0"
