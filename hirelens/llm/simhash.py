"""Fingerprints of documents whose bits agree as far as the documents do, and a search for near ones."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import saved
from hirelens.llm.text_arrays import Texts, mix, ngram_hashes, text_slices

#: Bits of a fingerprint, as 64-bit words.
WORDS = 4
#: Radius of the search in bits. Single words changed all over a text that leave its sets of five-word
#: sequences 0.8 similar change about 1 in 22 word pairs. That turns the vector of pairs by acos(1 - 1 / 22.5)
#: and flips 24 bits on average, with a standard deviation of 4.7; three of them more are allowed for.
RADIUS = 38
#: The search cuts fingerprints into BLOCKS; near ones differ in at most BLOCK_RADIUS bits in some block.
BLOCK_RADIUS = 2
BLOCKS = RADIUS // (BLOCK_RADIUS + 1) + 1
#: Most fingerprints that are searched for at once.
MOST_QUERIES = 1 << 20
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float) * 2 - 1


def fingerprints(texts: Texts) -> np.ndarray:
    """A row of ``8 * WORDS`` bytes for each text.

    Terms are pairs of lower-case words (a single word stands alone) and weigh as
    often as they occur. Each bit of a term's hash votes for or against the
    fingerprint's bit. Texts without words have all bits 0.
    """
    words = texts.lower().words()
    terms, offsets = ngram_hashes(words.hashes(), words.of, 2)
    row = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    votes = np.zeros((len(texts), 64 * WORDS))
    for i in range(WORDS):
        hashed = mix(terms + np.uint64(i + 1)).view(np.uint8).reshape(-1, 8)
        for j in range(8):
            counts = np.bincount(row + hashed[:, j], minlength=len(texts) * 256).reshape(-1, 256)
            votes[:, 64 * i + 8 * j : 64 * i + 8 * j + 8] = counts @ _SIGNS
    return np.packbits(votes > 0, axis=1)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits, from 0 for half of them or fewer to 1 for all."""
    return np.maximum(0, 1 - 2 * np.bitwise_count(a ^ b).sum(1) / (64 * WORDS))


def _hex(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes().hex() for x in rows], pa.string())


def _rows(fingerprints: list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(-1, 8 * WORDS)


def _texts(values: list[str]) -> Texts:
    (_, texts), *_ = text_slices(pa.array(values, pa.large_string()), 1 << 62)
    return texts


def with_next_text(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Add ``next_text``, the text of the document with the next smaller doc_id, to ``docs(doc_id, text)``.

    After the smallest comes the largest again. Ranges of ids with fixed limits are
    ordered one by one; each range also gets the first document of the range after
    it. Null ids count as the smallest; documents with equal ids follow by text.
    """
    spark = docs.sparkSession
    parts = min(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), 1000)
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("place", F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))))
    limits = sorted({int(x) for x in docs.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts)})
    ranged = docs.withColumn("range", F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<bigint>"), lambda x: F.col("place") < x)))
    first = sorted(ranged.groupBy("range").agg(F.max("place").alias("place")).collect())
    if not first:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"))
    heads = spark.createDataFrame([(place, first[i - 1][0]) for i, (_, place) in enumerate(first)], "place long, range int")
    guests = docs.join(F.broadcast(heads), "place").groupBy("range", "place").agg(F.max(F.struct(F.coalesce("text", F.lit("")).alias("text")))["text"].alias("text"))
    order = Window.partitionBy("range").orderBy("guest", F.desc("place"), F.desc_nulls_last("text"))
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests.select(F.lit(None).cast("long").alias("doc_id"), "text", "place", "range", F.lit(True).alias("guest")))
    return both.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it, and compare.

    In the edited form of a text of n code points, the last n // 2 are replaced by
    the first as many of the next document's. Returns per row of ``docs(doc_id,
    text)``: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: how far the text's fingerprint agrees with that of
    its edited form and with that of the next text, from 0 to 1.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            following = batch["next_text"].cast(pa.large_string()).fill_null("")
            for row, texts in text_slices(batch["text"]):
                own = [x or "" for x in batch["text"].slice(row, len(texts)).to_pylist()]
                after = following.slice(row, len(texts)).to_pylist()
                edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(own, after)]
                a, b = fingerprints(texts), fingerprints(_texts(edited))
                c = np.concatenate([fingerprints(part) for _, part in text_slices(following.slice(row, len(texts)))])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(texts)), pa.array(list(map(len, own)), pa.int64()), pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                    _hex(a), _hex(b), pa.array(_agreement(a, b)), pa.array(_agreement(a, c))],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_text(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def _block_keys(prints: np.ndarray) -> np.ndarray:
    """A key for each block of each fingerprint: the block's number, then its bits."""
    first = np.arange(BLOCKS) * 64 * WORDS // BLOCKS
    place = np.arange(64 * WORDS) - np.repeat(first, np.diff(first, append=64 * WORDS))
    return np.add.reduceat(np.unpackbits(prints, axis=1) * (1 << place), first, axis=1) + (np.arange(BLOCKS) << _block_bits())


def _block_bits() -> int:
    return -(-64 * WORDS // BLOCKS)


class NearSearch:
    """Finds those of some fingerprints, rows of bytes, that differ from a given one in at most RADIUS bits.

    A table for each block lists the fingerprints by their bits there. It is asked for
    all values within BLOCK_RADIUS bits of the given one's, so none is missed.
    """

    def __init__(self, prints: np.ndarray):
        keys = _block_keys(prints).ravel()
        self.words = prints.view(np.uint64)
        self.order = (np.argsort(keys, kind="stable") // BLOCKS).astype(np.int32)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=BLOCKS << _block_bits()))]).astype(np.int32)
        flips = [sum(1 << i for i in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(_block_bits()), n)]
        self.flips = np.array(flips)

    def near(self, prints: np.ndarray) -> Iterator[np.ndarray]:
        """For each of ``prints`` the places of the near ones, itself not among them."""
        for words, keys in zip(prints.view(np.uint64), _block_keys(prints)):
            asked = (keys[:, None] ^ self.flips).ravel()
            start = self.starts[asked]
            counts = self.starts[asked + 1] - start
            total = int(counts.sum())
            if 8 * total > len(self.words):  # comparing with all is quicker then
                found = np.arange(len(self.words))
            else:
                some = np.flatnonzero(counts)
                start, counts = start[some], counts[some]
                found = np.unique(self.order[np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(total)])
            differ = np.bitwise_count(self.words[found] ^ words).sum(1, dtype=np.int64)
            yield found[(differ > 0) & (differ <= RADIUS)]


def near_counts(queries: DataFrame, prints: DataFrame) -> DataFrame:
    """For each fingerprint of ``queries``, how many others in ``prints(fingerprint, copies)`` differ in at most RADIUS bits.

    Fingerprints are hexadecimal digits, each once in ``prints``. Returned are
    fingerprint and near, without those that have none. The tables of the queries go to all
    tasks, so that neither a pair of fingerprints nor a large group of near ones is
    ever shuffled. The fingerprints without any bit set, of texts without words, are left out.
    """
    spark = queries.sparkSession
    filled = f"fingerprint <> '{'0' * 16 * WORDS}'"
    asked = saved(queries.where(filled).select("fingerprint").distinct(), "asked_fingerprints")
    parts = asked.count() // MOST_QUERIES + 1

    def search(tables: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, near_search = tables.value
            near = np.zeros(len(rows), np.int64)
            for batch in batches:
                for copies, found in zip(batch["copies"].to_pylist(), near_search.near(_rows(batch["fingerprint"].to_pylist()))):
                    near[found] += copies
            some = np.flatnonzero(near)
            yield pa.RecordBatch.from_arrays([_hex(rows[some]), pa.array(near[some])], ["fingerprint", "near"])
        return count

    found = spark.createDataFrame([], "fingerprint string, near long")
    for part in range(parts):
        rows = _rows([r.fingerprint for r in asked.where(F.pmod(F.xxhash64("fingerprint"), F.lit(parts)) == part).collect()])
        tables = spark.sparkContext.broadcast((rows, NearSearch(rows)))
        found = found.union(prints.where(filled).select("fingerprint", "copies").mapInArrow(search(tables), "fingerprint string, near long"))
    return found.groupBy("fingerprint").agg(F.sum("near").alias("near"))


def fingerprint_report(docs: DataFrame, every: int = 20) -> DataFrame:
    """``compare_edits`` with n_near: for documents whose id is divisible by ``every``, how many others have an equal or near fingerprint; else null."""
    found = saved(compare_edits(docs), "fingerprints")
    copies = saved(found.groupBy("fingerprint").agg(F.count("*").alias("copies")), "fingerprint_copies")
    asked = found.where(F.col("doc_id") % every == 0).select("doc_id", "fingerprint")
    near = near_counts(asked, copies)
    counts = asked.select("fingerprint").distinct().join(copies, "fingerprint").join(near, "fingerprint", "left").select("fingerprint", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_near"))
    return found.join(counts, "fingerprint", "left").select(*found.columns, F.when(F.col("doc_id") % every == 0, F.col("n_near")).alias("n_near"))
