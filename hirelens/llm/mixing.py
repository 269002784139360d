"""Mix sources to target weights by thresholds on a hash, without sorting documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that each histogram tells apart, and the number of histograms.
BITS, LEVELS = 12, 3
#: Most copies of a document in the mix.
MOST = 3


def with_ticket(docs: DataFrame) -> DataFrame:
    """Add ``ticket``, a hash of the document below 2**63 that decides whether it is taken."""
    return docs.withColumn("ticket", F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 1))


def source_targets(totals: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Add target to ``totals(source, source_size)``, one row per source.

    In the order of their names, null last, sources have the weights in turn. They
    share the sum of all sizes by weight, but none gets more than MOST times its own
    size; what it can't take goes to the others by weight. So each target is
    min(MOST * size, level * weight) for one level, found from the sources that
    fill up first.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1)
    most = F.col("source_size") * F.lit(float(MOST))
    full_at = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    ranked = (totals.withColumn("weight", weight).withColumn("fills_at", most / F.col("weight"))
              .withColumn("filled", F.coalesce(F.sum(most).over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(full_at.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.col("filled")) / F.col("open")))
    level = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(Window.partitionBy())["level"]
    return ranked.select("source", "source_size", F.least(most, F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How often each source's documents are taken: one row per source of ``sizes(source, size, ticket)``.

    Every document is taken ``copies`` times, and once more if its ticket is below
    ``threshold``. A histogram of sizes by the ticket's first bits finds the bucket
    where the remaining budget ends; only that bucket is divided further. The last
    bucket is taken if that comes closer to the target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = saved(source_targets(totals, weights).withColumn("copies", copies.cast("long")).withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")), "mixing_targets")
    ends = plan.select("source", "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("taken"), F.lit(0).cast("long").alias("next"))
    for level in range(1, LEVELS + 1):
        shift = 63 - BITS * level
        open_bucket = sizes.alias("s").join(ends.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (F.shiftright("ticket", shift + BITS) == F.col("bucket")))
        histogram = open_bucket.groupBy("e.source", "budget", "taken", F.shiftright("ticket", shift).alias("b")).agg(F.sum("size").alias("size"))
        upto = F.col("taken") + F.sum("size").over(Window.partitionBy("source").orderBy("b"))
        over = F.col("upto") > F.col("budget")
        ends = saved(histogram.withColumn("upto", upto).groupBy("source", "budget").agg(
            F.min(F.when(over, F.col("b"))).alias("bucket"), F.max(F.when(over, F.col("taken")).otherwise(F.greatest("upto", "taken"))).alias("taken"), F.min(F.when(over, F.col("upto"))).alias("next")), "mixing_ends")
    last = F.when(F.col("next") - F.col("budget") < F.col("budget") - F.col("taken"), 1).otherwise(0)
    thresholds = ends.select(F.col("source").alias("of"), F.shiftleft(F.col("bucket") + last, 63 - BITS * LEVELS).alias("threshold"))
    return saved(plan.join(thresholds, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold")), "mixing_plan")


def taken_times(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``times``, how often the mix takes the document, to ``docs(source, ticket)``."""
    plan = plan.withColumnRenamed("source", "of")
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("times", F.col("copies") + F.when(F.col("ticket") < F.col("threshold"), 1).otherwise(0)).drop("of", "copies", "threshold"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words between white space; 0 for null text) and ticket of each document, as a table."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    return saved(with_ticket(docs.select("doc_id", "source", "text")).select("doc_id", "source", size.alias("size"), "ticket"), "document_sizes")


def mix_report(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per row of ``docs(doc_id, source, text)``: size, source_size, target (of its source) and taken, the words that the mix takes of it."""
    sizes = document_sizes(docs)
    return taken_times(sizes, mixing_plan(sizes, weights)).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with the same columns, whatever their names."""
    rows = with_ticket(docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"), "doc_id", "source", "text")).drop("doc_id", "text")
    chosen = taken_times(rows, mixing_plan(document_sizes(docs), weights))
    return chosen.where("times > 0").select("document", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("document.*")
