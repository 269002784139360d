"""Detect licenses in texts by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.license_rules import GATE, Rule, license_rules
from hirelens.llm.matches import bound, find_all

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII letters, digits and everything beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words_in(piece: Column) -> Column:
    """Words in a piece of a text whose words are each followed by one space."""
    return F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add n_words and ``detections`` to ``docs(text)``: what remains of the rules' matches.

    A detection has first and last (places of words, from 0), label, rank and
    weight. Only texts that pass the gate are looked at rule by rule, and a rule's
    pattern only runs where its keyword stands. A detection is suppressed when one
    of a better rank covers it, or a longer one of its own rank does; detections of
    rank 0 always stay. Null text counts as empty; texts without license have an
    empty array.
    """
    rules = license_rules() if rules is None else rules
    table = F.array(*(F.struct(F.lit(f" {r.keyword} ").alias("keyword"), F.lit(f"(?<= )(?:{r.pattern}) ").alias("pattern"), F.lit(r.label).alias("label"), F.lit(r.rank).alias("rank"), F.lit(r.weight).alias("weight")) for r in rules))
    text = F.coalesce("text", F.lit(""))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), BETWEEN, " ")), F.lit(" "))

    def detect(words: Column) -> Column:
        with_keyword = F.filter(table, lambda r: F.contains(words, r["keyword"]))
        return F.flatten(F.transform(with_keyword, lambda r: F.transform(
            find_all(words, r["pattern"], measure=_words_in),
            lambda m: F.struct((m["start"] - 1).alias("first"), (m["end"] - 2).alias("last"), r["label"].alias("label"), r["rank"].alias("rank"), r["weight"].alias("weight")))))

    def covered(d: Column, all_found: Column) -> Column:
        return F.exists(all_found, lambda o: (o["first"] <= d["first"]) & (o["last"] >= d["last"]) & (
            (o["rank"] < d["rank"]) | (o["rank"] == d["rank"]) & (o["last"] - o["first"] > d["last"] - d["first"])))

    none = F.array().cast("array<struct<first:bigint,last:bigint,label:string,rank:int,weight:double>>")
    found = F.when(text.rlike(GATE), bound(bound(plain, detect), lambda found: F.filter(found, lambda d: (d["rank"] == 0) | ~covered(d, found))))
    return docs.withColumns({"n_words": F.regexp_count(text, F.lit(WORD)).cast("long"), "detections": F.coalesce(found, none)})


def license_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the licenses found in its whole text.

    n_words; n_base, first_word, last_word and base_labels for the fixed phrases
    (their number, smallest and largest start, and labels); labels for everything
    found; score, the weight of the surest detection, 0 without any.
    """
    base = F.filter("detections", lambda d: d["rank"] == 0)
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    starts = lambda found: F.transform(found, lambda d: d["first"])
    return scan_licenses(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts(base)).alias("first_word"), F.array_max(starts(base)).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d["weight"])), F.lit(0.0)).alias("score"))
