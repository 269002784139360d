"""Find secrets in texts: known shapes, and strings that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.matches import bound, find_all

#: kind -> pattern, group whose length counts, least length. In this order at equal starts.
SHAPES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A string long enough for the tests; only texts with one, or with an assignment, are looked at closely.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
GATE = r"[A-Za-z0-9+/_-]{20}|(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LOWER, LETTERS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE36 = LOWER + "0123456789"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: By alphabet, the symbols that make up most of ordinary strings (digits of numbers, frequent letters of words, separators
#: in names and paths) and the share that they have there.
ORDINARY = {HEX: ("0123456789", 0.95), BASE32: ("ETAOINSHRL", 0.6), LOWER: ("etaoinshrl", 0.73), LETTERS: ("etaoinshrlETAOINSHRL", 0.7),
            BASE36: ("etaoinshrl", 0.6), BASE64: ("etaoinshrlETAOINSHRL+/", 0.6)}
#: Places where a string changes between small letters, capitals and digits, but for one capital that begins a word, and how often ordinary strings do.
CHANGE, CHANGES = r"(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])|(?<=[A-Z][A-Z])(?=[a-z])", 0.15
#: Share of random strings that the tests of randomness may dismiss.
DISMISSED = 0.01


def _upper_tail(z: Column) -> Column:
    """About the share of a normal distribution above ``z``; off by less than 0.0002."""
    return bound(z, lambda z: 1 / (1 + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z)))


def _encoded(string: Column) -> Column:
    """The string's symbols ``s``, the alphabet of its encoding, and its ordinary symbols with their share.

    The encoding is inferred: hexadecimal, base 32, letters alone, lower-case letters and digits, else base 64."""
    def encoding(symbols: Column, alphabet: str) -> Column:
        ordinary, share = ORDINARY[alphabet]
        return F.struct(symbols.alias("s"), F.lit(alphabet).alias("alphabet"), F.lit(ordinary).alias("ordinary"), F.lit(share).alias("share"))

    return F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), encoding(F.lower(string), HEX)).when(
        string.rlike("^[A-Z2-7]+=*$"), encoding(F.rtrim(string, F.lit("=")), BASE32)).when(
        string.rlike("^[a-z]+=*$"), encoding(F.rtrim(string, F.lit("=")), LOWER)).when(
        string.rlike("^[A-Za-z]+=*$"), encoding(F.rtrim(string, F.lit("=")), LETTERS)).when(
        string.rlike("^[a-z0-9]+=*$"), encoding(F.rtrim(string, F.lit("=")), BASE36)).otherwise(
        encoding(F.translate(F.rtrim(string, F.lit("=")), "-_", "+/"), BASE64))


def ordinary_p_value(e: Column) -> Column:
    """How likely an ordinary word, name, path or number looks as random as the encoded string ``e``.

    Two binomial tests, of the share of ordinary symbols and of changes between
    kinds of symbols, are combined by the sum of their deviations. Small letters
    alone have no changes, so there the first test decides.
    """
    def deviation(found: Column, n: Column, share: Column) -> Column:
        return (found - n * share - 0.5) / F.sqrt(n * share * (1 - share))

    n = F.length(e["s"])
    rare = deviation(F.length(F.call_function("translate", e["s"], e["ordinary"], F.lit(""))), n, 1 - e["share"])
    changes = deviation(F.regexp_count(e["s"], F.lit(CHANGE)), n - 1, F.lit(CHANGES))
    both = F.when(e["alphabet"] == LOWER, rare).otherwise((rare + changes) / F.sqrt(F.lit(2.0)))
    return _upper_tail(F.greatest(F.least(both, F.lit(8.0)), F.lit(0.0)))


def disorder_p_value(e: Column) -> Column:
    """How likely a random string looks as ordered as the encoded string ``e``.

    The smallest p-value of three tests counts, times three: a chi-squared test of
    equal use of the alphabet, a runs test on the halves of the alphabet, and the
    correlation of each symbol's place in the alphabet with that of the next.
    """
    def uniformity(e: Column) -> Column:
        symbols, n = F.length(e["alphabet"]), F.length(e["s"])
        squares = F.aggregate(F.split(e["alphabet"], ""), F.lit(0.0), lambda total, c: total + F.pow((n - F.length(F.replace(e["s"], c, F.lit("")))).cast("double"), F.lit(2)))
        free = 2 / (9 * (symbols - 1).cast("double"))
        return _upper_tail((F.pow((squares * symbols / n - n) / (symbols - 1), F.lit(1 / 3)) - 1 + free) / F.sqrt(free))

    def order(e: Column) -> Column:
        places = F.transform(F.split(e["s"], ""), lambda c: F.call_function("instr", e["alphabet"], c) - (F.length(e["alphabet"]) + 1) / 2)
        return bound(F.struct(places.alias("x"), F.transform(places, lambda x: F.when(x > 0, 1).otherwise(0)).alias("half")), lambda v: F.least(runs(v["half"]), correlation(v["x"])))

    def neighbours(values: Column, zero: Column, use) -> Column:
        return F.aggregate(F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), use), zero, lambda total, x: total + x)

    def runs(half: Column) -> Column:
        changes = neighbours(half, F.lit(0), lambda a, b: F.when(a != b, 1).otherwise(0))
        ones = F.aggregate(half, F.lit(0), lambda total, x: total + x).cast("double")
        expected = bound(ones, lambda ones: 2 * ones * (F.size(half) - ones) / F.size(half))
        return bound(expected, lambda mean: 2 * _upper_tail(F.least(F.abs(changes - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (F.size(half) - 1), F.lit(1e-9))), F.lit(8.0))))

    def correlation(x: Column) -> Column:
        spread = F.aggregate(x, F.lit(0.0), lambda total, v: total + (v * v).cast("double"))
        products = neighbours(x, F.lit(0.0), lambda a, b: (a * b).cast("double"))
        return 2 * _upper_tail(F.least(F.abs(products / F.greatest(spread, F.lit(1e-9))) * F.sqrt(F.size(x).cast("double")), F.lit(8.0)))

    return F.least(F.lit(1.0), 3 * F.least(uniformity(e), order(e)))


def _random_strings(text: Column, level: float) -> Column:
    """Candidates that are too random for ordinary text and pass the tests of randomness.

    Among a text's candidates, the Benjamini-Hochberg procedure picks those that
    don't look ordinary, with weights in proportion to length: the tests tell more
    about longer strings. So at most about ``level`` of the strings reported are
    ordinary after all.
    """
    def judge(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda total, m: total + F.length(m["match"]))
        scored = F.transform(found, lambda m: bound(_encoded(m["match"]), lambda e: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), e.alias("e"), (ordinary_p_value(e) * total / F.size(found) / F.length(m["match"])).alias("p"))))
        return bound(scored, lambda s: bound(limit(s), lambda most: F.filter(s, lambda m: (m["p"] <= most) & (disorder_p_value(m["e"]) > DISMISSED))))

    def limit(scored: Column) -> Column:
        ranked = F.array_sort(F.transform(scored, lambda m: m["p"]))
        passed = F.transform(ranked, lambda p, i: F.when(p <= F.lit(level) * (i + 1) / F.size(scored), p).otherwise(F.lit(-1.0)))
        return F.coalesce(F.array_max(passed), F.lit(-1.0))

    return bound(find_all(text, F.lit(CANDIDATE)), judge)


def scan_secrets(docs: DataFrame, level: float = 0.1) -> DataFrame:
    """Add ``secrets`` to ``docs(text)``: an array of start, rank, end and kind, by place.

    Places count code points from 0, ends are exclusive. Kinds are those of SHAPES,
    whose matches always count if long enough, then ``random`` for strings that look
    random, not like ordinary text, and that no shape covers. Null and empty texts have an
    empty array.
    """
    text = F.coalesce("text", F.lit(""))

    def span(m: Column, rank: int, kind: str) -> Column:
        return F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))

    def shaped(t: Column, rank: int, kind: str) -> Column:
        pattern, group, least = SHAPES[kind]
        return F.transform(F.filter(find_all(t, F.lit(pattern), group), lambda m: F.length(m["value"]) >= least), lambda m: span(m, rank, kind))

    def spans(t: Column) -> Column:
        return bound(F.concat(*(shaped(t, i, kind) for i, kind in enumerate(SHAPES))), lambda known: F.array_sort(F.concat(known, F.transform(
            F.filter(_random_strings(t, level), lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))),
            lambda m: span(m, len(SHAPES), "random")))))

    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return docs.withColumn("secrets", F.coalesce(F.when(text.rlike(GATE), bound(text, spans)), none))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: counts of the known shapes, a digest of their places, and all places."""
    counts = [F.regexp_count(F.array_join(F.transform("secrets", lambda s: s["kind"]), ","), F.lit(kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < len(SHAPES))), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
