"""Tag texts with skills from a curated regex taxonomy.

The taxonomy (skill, pattern, match type) and the exclusions are hand-kept and
small beside the texts.  They travel as arrays of rules in blocks of bounded
size, so texts are never shuffled to the patterns and a taxonomy of any size
takes the same way.  Before matching, rows are collapsed to distinct (key, text)
pairs with a map-side partial aggregate, so repeat scrapes of an unchanged
description are matched once.

Matching rules:
* ``standard`` patterns match the lower-cased text with the lower-cased
  pattern; ``contextual`` patterns match case-sensitively; any other or NULL
  match type, a NULL pattern and a NULL text match nothing.
* A pattern is a regular expression in which ``.`` also matches line breaks.
  It must not be preceded or followed by an ASCII word character
  ``[A-Za-z0-9_]``; lookarounds are used instead of ``\\b`` because Java's
  ``\\b`` treats accented letters as word characters.
* An exclusion vetoes its skill for a text when the text contains a match of
  it (case-sensitive search); it removes every synonym's match of that skill
  in that text.  NULL or blank exclusions are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_CHARS = "A-Za-z0-9_"
#: Patterns that are tried on a text in one go.
BLOCK = 1000
_META = r"[\\^$.|?*+()\[\]{}]"


def _bounded(pattern: Column) -> Column:
    """The pattern, matching only between non-word characters.

    A plain literal is written literal-first, with the check of the character
    before it as a fixed-length lookbehind after it: the same matches, but the
    regex engine can scan for the literal instead of testing a lookbehind at
    every position.
    """
    literal = F.concat(F.lit("(?s)"), pattern, F.lit(f"(?<![{WORD_CHARS}].{{"), F.length(pattern), F.lit(f"}})(?![{WORD_CHARS}])"))
    general = F.concat(F.lit(f"(?s)(?<![{WORD_CHARS}])(?:"), pattern, F.lit(f")(?![{WORD_CHARS}])"))
    return F.when(pattern.rlike(_META) | (pattern == ""), general).otherwise(literal)


def _required_text(pattern: Column) -> Column:
    """Text that every match contains: the longest piece between ``.`` wildcards
    of a pattern without other syntax, else nothing."""
    pieces = F.split(pattern, "[.]")
    longest = F.array_max(F.transform(pieces, lambda x: F.struct(F.length(x).alias("n"), x.alias("piece"))))["piece"]
    return F.when(F.replace(pattern, F.lit("."), F.lit("")).rlike(_META), F.lit("")).otherwise(longest)


def rule_blocks(taxonomy: DataFrame, exclusions: DataFrame | None = None, skill_col: str = "skill_name",
                pattern_col: str = "match_text", type_col: str = "match_type",
                exclusion_col: str = "exclusion_regex") -> DataFrame:
    """The taxonomy as numbered blocks of at most BLOCK rules: ``rules``, an array of skill,
    regex, needed (text that every match contains), case_sensitive and vetoes.

    A taxonomy without a match-type column is treated as all ``standard``.
    Standard patterns are lower-cased by Spark so text and pattern fold alike.
    Exclusions belong to the skill of the same name; a missing name has none.
    """
    mtype = F.col(type_col) if type_col in taxonomy.columns else F.lit("standard")
    pattern = F.when(mtype == "standard", F.lower(pattern_col)).when(mtype == "contextual", F.col(pattern_col))
    rules = (taxonomy.select(F.col(skill_col).alias("skill"), pattern.alias("pattern"), (mtype == "contextual").alias("case_sensitive"))
             .where(F.col("pattern").isNotNull()).distinct())
    none = F.array().cast("array<string>")
    if exclusions is None:
        rules = rules.withColumn("vetoes", none)
    else:
        vetoes = (exclusions.where(F.trim(exclusion_col) != "").groupBy(F.col(skill_col).alias("of"))
                  .agg(F.collect_set(exclusion_col).alias("vetoes")))
        rules = rules.join(vetoes, F.col("skill") == F.col("of"), "left").withColumn("vetoes", F.coalesce("vetoes", none))
    place = F.row_number().over(Window.orderBy("skill", "pattern", "case_sensitive")) - 1
    rule = F.struct("skill", _bounded(F.col("pattern")).alias("regex"), _required_text(F.col("pattern")).alias("needed"), "case_sensitive", "vetoes")
    return rules.select(F.floor(place / BLOCK).alias("block"), rule.alias("rule")).groupBy("block").agg(F.collect_list("rule").alias("rules"))


def tag_skills(docs: DataFrame, rules: DataFrame, key_cols: list[str], text_col: str,
               skill_out: str = "skill_name", skill_value=None) -> DataFrame:
    """Distinct (keys..., skill) for every text with an unvetoed match.

    Rows are first reduced to distinct (keys, text). Each text then meets each
    block of rules where it lies; a rule's regex only runs when the text
    contains what the rule needs. The rules are data, not part of the plan, so
    any number of them takes the same way. ``skill_value`` maps the skill's name
    to the value returned (for example its hash key).
    """
    texts = (docs.select(*key_cols, F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
             .withColumn("_lower", F.lower("_text")))
    last = rules.select(F.coalesce(F.max("block"), F.lit(0))).scalar()
    each = texts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))

    def found(r: Column) -> Column:
        target = F.when(r["case_sensitive"], F.col("_text")).otherwise(F.col("_lower"))
        return target.contains(r["needed"]) & F.regexp_like(target, r["regex"]) & ~F.exists(r["vetoes"], lambda x: F.regexp_like(F.col("_text"), x))

    skills = F.array_distinct(F.transform(F.filter("rules", found), lambda r: F.struct(r["skill"].alias("name"))))
    name = F.col("_skill.name")
    return (each.join(F.broadcast(rules), "block").select(*key_cols, F.explode(skills).alias("_skill"))
            .select(*key_cols, (name if skill_value is None else skill_value(name)).alias(skill_out)).distinct())


def match_taxonomy(docs: DataFrame, taxonomy: DataFrame, id_col: str = "job_posting_sk",
                   text_col: str = "job_description") -> DataFrame:
    """Distinct (id, skill_name) for each skill any of the id's texts matches,
    before exclusions."""
    return tag_skills(docs, rule_blocks(taxonomy), [id_col], text_col)


def apply_exclusions(docs: DataFrame, taxonomy: DataFrame, exclusions: DataFrame,
                     id_col: str = "job_posting_sk", text_col: str = "job_description",
                     mode: str = "search", skill_out: str = "skill_name", skill_value=None) -> DataFrame:
    """Distinct (id, skill_name) with an unvetoed match in at least one text.

    ``mode='search'`` vetoes when the exclusion occurs anywhere in the text;
    ``mode='full'`` only when it matches the whole text, over all its lines.
    """
    if mode not in ("search", "full"):
        raise ValueError("mode must be 'search' or 'full'")
    if mode == "full":
        exclusions = exclusions.where(F.trim("exclusion_regex") != "").withColumn(
            "exclusion_regex", F.concat(F.lit("(?s)\\A(?:"), F.col("exclusion_regex"), F.lit(")\\z")))
    return tag_skills(docs, rule_blocks(taxonomy, exclusions), [id_col], text_col, skill_out, skill_value)


def combine_patterns(df: DataFrame, key: str = "skill_name",
                     pattern: str = "exclusion_regex") -> DataFrame:
    """Per key, its non-blank patterns parenthesized, sorted by code point and
    joined by '|' into one alternation.  Repeated patterns repeat."""
    wrapped = (df.where(F.col(pattern).isNotNull() & (F.trim(F.col(pattern)) != ""))
               .select(key, F.concat(F.lit("("), F.col(pattern), F.lit(")")).alias("_p"),
                       F.col(pattern).alias("_raw")))
    return (wrapped.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(F.col("_raw"), F.col("_p")))).alias("_ps"))
            .select(key, F.array_join(F.transform("_ps", lambda s: s["_p"]), "|")
                    .alias(f"combined_{pattern}")))
