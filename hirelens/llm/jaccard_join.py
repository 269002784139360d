"""Find documents whose word n-gram sets are similar, by enumerated partition signatures.

Two sets of sizes a and b with a Jaccard similarity of s or more differ in at
most (1 - s) / (1 + s) * (a + b) elements. For sets in one band of sizes, that
bounds the difference by a number k. The domain of n-grams is dealt by hash into
more than k / 2 partitions of three parts each, so that in some partition two
similar sets differ in one element at most, and two of its three parts agree. A
signature hashes the elements in two parts of a partition; all three choices are
enumerated, and similar sets share at least one signature (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", 2006).

Signatures only propose pairs; a pair counts when its whole sets are similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.bloom import bloom_filter
from hirelens.llm.components import connected_components
from hirelens.llm.storage import saved
from hirelens.llm.text_arrays import Texts, distinct_by_text, mix, ngram_hashes, segment_sums, text_slices

#: 64-bit words of the parity sketch of a set.
SKETCH_WORDS = 8
#: Sketches of larger sets hold a sample of their elements. A similar pair passes for different with a probability below exp(-SAMPLE_MARGIN).
SAMPLE_MARGIN = 30
#: Share of a set's signatures that may be left out because they hold too few elements to tell sets apart.
WEAK_SHARE = 0.05
#: Further partitions, as a share of those needed; similar sets then share as many more signatures.
EXTRA_SHARE = 0.08
#: Bits of a signature. Signatures are most of what is shuffled; two that agree by chance only propose a pair more.
SIGNATURE_BITS = 48


def ngram_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as hashes, and where each text's begin."""
    words = texts.lower().words()
    return distinct_by_text(*ngram_hashes(words.hashes(), words.of, n))


def size_bands(percent: int) -> np.ndarray:
    """Lower ends of size bands so wide that similar sets lie in one band or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 10_000 // percent**2)))
    return np.array(lows)


def _partition_counts(band: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pairs of sets up to a band: partitions of which two similar sets agree in one at least, signatures that a set may leave out, and further partitions; all 0 where similar sets are equal."""
    differ = (100 - percent) * 2 * (size_bands(percent)[band + 1] - 1) // (100 + percent)
    least = np.where(differ > 0, differ // 2 + 1, 0)
    return least, (WEAK_SHARE * least).astype(np.int64), (EXTRA_SHARE * least).astype(np.int64)


def least_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many signatures a set of each size has in common with any similar one that isn't larger."""
    return 1 + _partition_counts(np.maximum(np.searchsorted(size_bands(percent), sizes, "right") - 1, 0), percent)[2]


def signatures(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of each set, the set that each belongs to, and whether it is for the set's own band (0) or the next (1).

    A set has those of its band, and those of the next band if it can be similar
    to a set there. Each set leaves out at most t signatures, those with the
    fewest elements; 2t more partitions make up for it, as two similar sets then
    agree in over 2t partitions. Still further ones let similar sets share several.
    """
    lows, sizes = size_bands(percent), np.diff(offsets)
    band = np.searchsorted(lows, sizes, "right") - 1
    of, high = np.repeat(np.arange(len(sizes)), sizes), values >> np.uint64(32)
    elements = mix(values + np.uint64(1))
    all_signatures, owners, steps = [], [], []
    for step in (0, 1):
        own = np.maximum(band + step, 0)
        least, weak, extra = _partition_counts(own, percent)
        here = (sizes > 0) & (least > 0) & ((step == 0) | (100 * sizes >= percent * lows[own]))
        partitions = np.where(here, least + 2 * weak + extra, 0)
        first = np.concatenate([[0], np.cumsum(3 * partitions)])
        inside = here[of]
        part = first[of[inside]] + (high[inside] * (3 * partitions[of[inside]]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, part, elements[inside])
        counts = np.bincount(part, minlength=first[-1]).reshape(-1, 3)
        sums = sums.reshape(-1, 3)
        owner = np.repeat(np.arange(len(sizes)), partitions)
        place = np.arange(len(owner)) - first[owner] // 3
        salt = mix((place << 24 | own[owner] << 2).astype(np.uint64))
        found = np.stack([mix(sums[:, a] * np.uint64(3) + mix(sums[:, b]) + salt + np.uint64(a)) for a, b in ((0, 1), (1, 2), (2, 0))], 1).ravel()
        filled = np.stack([counts[:, a] + counts[:, b] for a, b in ((0, 1), (1, 2), (2, 0))], 1).ravel()
        limit = np.full(len(sizes), -1)
        for few in range(6):
            limit = np.where((limit == few - 1) & (segment_sums((filled <= few).astype(np.int64), first) <= weak), few, limit)
        owner = np.repeat(owner, 3)
        keep = filled > limit[owner]
        all_signatures.append(found[keep] >> np.uint64(64 - SIGNATURE_BITS))
        owners.append(owner[keep])
        steps.append(np.full(len(owners[-1]), step))
    return np.concatenate(all_signatures), np.concatenate(owners), np.concatenate(steps)


def _sample_rates(band: np.ndarray, percent: int) -> np.ndarray:
    """One in how many elements a sketch holds, for pairs of sets up to a band; else the sketches of large sets would differ in half of their bits, similar or not."""
    differ = (100 - percent) * 2 * (size_bands(percent)[band + 1] - 1) // (100 + percent)
    return np.where(differ > 32 * SKETCH_WORDS, -(-differ // (10 * SKETCH_WORDS)), 1)


def _sketches(values: np.ndarray, offsets: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """For each set, bits that tell whether an odd number of its sampled elements hash to them.

    Two sets differ in at least as many sampled elements as their sketches differ in bits.
    """
    bits = 64 * SKETCH_WORDS
    hashes = mix(values + np.uint64(2))
    sampled = (hashes >> np.uint64(32)) % np.repeat(rates, np.diff(offsets)).astype(np.uint64) == 0
    places = np.repeat(np.arange(len(offsets) - 1) * bits, np.diff(offsets)) + (hashes % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(places[sampled], minlength=(len(offsets) - 1) * bits) % 2
    return np.packbits(odd.astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).reshape(-1, SKETCH_WORDS)


def describe_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: doc_id, the size of its n-gram set, a digest of the set, the number of signatures it shares with similar ones, and for its own and the next size band its sample rate and parity sketch (``rate0, s0_0, s0_1, ..., rate1, s1_0, ...``)."""
    names = [x for step in (0, 1) for x in (f"rate{step}", *(f"s{step}_{i}" for i in range(SKETCH_WORDS)))]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                values, offsets = ngram_sets(texts, n)
                band = np.maximum(np.searchsorted(size_bands(percent), np.diff(offsets), "right") - 1, 0)
                sketches = []
                for step in (0, 1):
                    rates = _sample_rates(band + step, percent)
                    sketches += [rates, *_sketches(values, offsets, rates).T]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.array(np.diff(offsets)), pa.array(segment_sums(mix(values), offsets).view(np.int64)), pa.array(least_shared(np.diff(offsets), percent)), *(pa.array(x.copy()) for x in sketches)],
                    ["doc_id", "n_shingles", "digest", "shares", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, digest long, shares long, " + ", ".join(f"{x} long" for x in names))


def _signature_rows(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The signatures of each different set, once for each task that has it."""
    def enumerate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                values, offsets = ngram_sets(texts, n)
                digests, sizes = segment_sums(mix(values), offsets).view(np.int64), np.diff(offsets)
                new = np.zeros(len(digests), bool)
                for i, digest in enumerate(digests.tolist()):
                    new[i] = digest not in seen
                    seen.add(digest)
                values, digests, offsets = values[np.repeat(new, sizes)], digests[new], np.concatenate([[0], np.cumsum(sizes[new])])
                found, owner, step = signatures(values, offsets, percent)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(digests[owner]), pa.array(step)], ["signature", "digest", "step"])

    return docs.select("text").mapInArrow(enumerate_signatures, "signature long, digest long, step long")


def _similar(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of documents whose whole sets are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for row, left in text_slices(batch["text_a"]):
                x, of_x = ngram_sets(left, n)
                for start, right in text_slices(batch["text_b"].slice(row, len(left))):
                    y, of_y = ngram_sets(right, n)
                    for i in range(len(right)):
                        both = np.concatenate([x[of_x[start + i] : of_x[start + i + 1]], y[of_y[i] : of_y[i + 1]]])
                        both.sort()
                        shared = int((both[1:] == both[:-1]).sum())
                        keep[row + start + i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    involved = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared_ids")
    possible = docs.select(F.col("doc_id").cast("long"), "text").where(bloom_filter(involved, "doc_id")(F.col("doc_id").cast("long")))
    texts = saved(possible.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared_texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word n-grams.

    Words are split at ASCII white space after lower-casing A-Z; a text with fewer
    than ``n`` words has its whole sequence as the only element. Two documents are
    linked when 100 * intersection >= ``percent`` * union. Returns one row per row
    of ``docs(doc_id, text)``: doc_id, n_shingles (the size of its set) and
    component_id, the smallest doc_id of its group. Documents without words, with
    null text too, are linked with nothing; other columns are ignored. Rows with a
    null doc_id get a null component_id unless an equal text has a doc_id.

    Documents with equal sets act as one from the start. Of those that share a
    signature, each is compared with one first, then only those that are still in
    different groups and share enough signatures are compared, so that a large group of copies never makes all
    of its pairs. Nothing but minima is gathered by group.
    """
    names = ["rate", *(f"s{i}" for i in range(SKETCH_WORDS))]
    by_step = [["rate0", *(f"s0_{i}" for i in range(SKETCH_WORDS))], ["rate1", *(f"s1_{i}" for i in range(SKETCH_WORDS))]]
    sets = saved(describe_sets(docs, n, percent), "ngram_sets")
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("shares").alias("shares"), *(F.first(x).alias(x) for x in by_step[0] + by_step[1]))
    group = "over (partition by signature)"
    # Copies are dropped before the window, in the shuffle that it needs anyway.
    shared = (_signature_rows(docs, n, percent).repartition("signature").distinct()
              .select("signature", "digest", "step", F.expr(f"min(digest) {group}").alias("low"), F.expr(f"max(digest) {group}").alias("high"))
              .where("low <> high").select("signature", "digest", "step"))
    sketch = [F.when(F.col("step") == 0, F.col(own)).otherwise(F.col(next_)).alias(x) for x, own, next_ in zip(names, *by_step)]
    members = saved(shared.join(classes, "digest").select("signature", "node", "size", "shares", *sketch), "signature_members")

    differing = " + ".join(f"bit_count(x.{s} ^ y.{s})" for s in names[1:])
    most = f"({2 * (100 - percent)} * (x.size + y.size) / ({100 + percent} * (x.rate + y.rate)))"
    margin = f"if(x.rate + y.rate = 2, 0, {SAMPLE_MARGIN / 3} + sqrt({SAMPLE_MARGIN**2 / 9} + {2 * SAMPLE_MARGIN} * {most}))"
    near = F.expr(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size) and {differing} <= {most} + {margin} + 1e-6")

    shared_count = F.count("*").alias("n"), F.max(F.greatest("x.shares", "y.shares")).alias("shares")
    # Both sides of the joins below use the same columns of the same rows, so that Spark shuffles them once.
    lowest = members.groupBy("signature").agg(F.min("node").alias("first"))
    firsts = members.join(lowest, "signature").where("node <= first").drop("first")
    stars = saved(members.alias("x").join(firsts.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.node") > F.col("y.node")) & near)
                  .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(*shared_count).where("n >= shares").select("a", "b"), "candidates")
    links = saved(_similar(stars, docs, n, percent), "links")
    groups = connected_components(links)

    labelled = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("signature")
    open_members = saved(labelled.join(mixed, "signature", "left_semi"), "open_members")
    rest = saved(open_members.alias("x").join(open_members.alias("y"), (F.col("x.signature") == F.col("y.signature")) & (F.col("x.component") > F.col("y.component")) & near)
                 .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).agg(*shared_count)
                 .where("n >= shares").select("a", "b")
                 .join(stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).union(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))), ["a", "b"], "left_anti"), "candidates")
    if not rest.isEmpty():
        more = _similar(rest, docs, n, percent)
        groups = connected_components(links.union(more))

    nodes = classes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    whole = sets.where("n_shingles > 0").select("doc_id", "n_shingles", "digest").join(nodes, "digest", "left").select("doc_id", "n_shingles", "component_id")
    return whole.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def without_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of similar documents, with all their columns.

    Rows with a null doc_id stay. Most documents are like no other; a Bloom filter
    lets them pass without a shuffle of their texts.
    """
    repeated = saved(similar_groups(docs, n, percent).where("component_id <> doc_id").select("doc_id").distinct(), "similar_documents")
    may_go = F.coalesce(bloom_filter(repeated, "doc_id")(F.col("doc_id").cast("long")), F.lit(False))
    return docs.where(~may_go).union(docs.where(may_go).join(repeated, "doc_id", "left_anti").select(docs.columns))
