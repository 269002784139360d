"""Exact ranked search by words, skipping blocks of similar documents.

The documents' words that queries name become sparse vectors. Tasks index a segment
of documents at a time: each word's list of documents is divided into blocks of
similar ones, and a block keeps the maximum of every coordinate. The sum of a query's
coordinates there bounds the score of all its documents. A block is skipped only if
that bound is below a score that enough documents have reached; all other documents
are scored in full, so the result is that of a search without an index.

Lists are searched from the rarest word to the most frequent. A document that a later
list brings for the first time has none of the earlier words, so only the words left
count for its bound, and long lists are mostly skipped.

Scores are sums of 64-bit integers below 2**53, which floating-point products give exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import saved
from hirelens.llm.text_arrays import Spans, Texts, text_slices

#: Queries searched together; more take several rounds over the documents.
QUERIES = 1000
#: Documents a list may have before it is divided, and the number of documents that others are compared with.
BLOCK, CENTRES = 32, 32
#: Numbers in a segment's table of documents by words; bounds a worker's memory.
CELLS = 1 << 22

_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(texts: Texts) -> Spans:
    """Runs of A-Z, a-z, 0-9 and all characters beyond ASCII, with A-Z in lower case."""
    texts = texts.lower()
    inside = np.concatenate([[False], _TERM[texts.data], [False]])
    first = np.zeros(len(texts.data) + 1, bool)
    first[texts.offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    return Spans(texts.data, start, end, np.searchsorted(start, texts.offsets))


def document_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, n, words, counts)`` of documents with terms: how many they have, and which of the sorted hashes in ``vocabulary`` how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch["text"]):
                spans = terms(texts)
                hashes, text = spans.hashes(), np.repeat(np.arange(len(texts)), spans.counts())
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                found = vocabulary[at] == hashes
                pairs, counts = np.unique(text[found] << 32 | at[found], return_counts=True)
                of = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)) * 4
                binary = lambda values: pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(of.astype(np.int64)), pa.py_buffer(values.astype("<i4"))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(texts)), pa.array(spans.counts()), binary(pairs & 0xFFFFFFFF), binary(counts)], ["doc_id", "n", "words", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, words binary, counts binary").where("n > 0")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` words occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch["words"].to_pylist()), "<i4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(found)], ["word", "df"])

    rows = vectors.select("words").mapInArrow(run, "word long, df long").groupBy("word").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(size, np.int64)
    out[rows["word"]] = rows["df"]
    return out


class Segment:
    """Some documents by the impacts of their words, with blocks of similar documents for every word."""

    def __init__(self, impacts: np.ndarray):
        self.impacts = impacts
        length = np.sqrt((impacts**2).sum(1, keepdims=True))
        length[length == 0] = 1
        like = (impacts / length).astype(np.float32)
        self.nearest = (like @ like[:: max(1, len(like) // CENTRES)].T).argmax(1)
        self.word, self.doc = np.nonzero(impacts.T)
        self.lists = np.searchsorted(self.word, np.arange(impacts.shape[1] + 1))

    def blocks(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The blocks of the words from ``first`` to ``last``: word, documents, where each block's begin, and its maxima from ``first`` on."""
        word, doc = (x[self.lists[first] : self.lists[last]] for x in (self.word, self.doc))
        long = np.diff(self.lists)[word] > BLOCK
        key = word * (CENTRES * 4) + np.where(long, self.nearest[doc], 0)
        order = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.diff(key[order], prepend=-1))
        doc = doc[order]
        return word[order][begin], doc, begin, np.maximum.reduceat(self.impacts[:, first:][doc], begin, axis=0)


class Best:
    """The ``k`` highest-scoring documents of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores, self.docs = k, np.zeros((queries, k), np.int64), np.zeros((queries, k), np.int64)

    def least(self) -> np.ndarray:
        """What a document must score at least to be among them."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores by query."""
        for q in np.flatnonzero((scores >= self.least()).any(0)):
            some = scores[:, q] >= max(self.scores[q, -1], 1)
            all_scores, all_docs = np.append(self.scores[q], scores[some, q]), np.append(self.docs[q], docs[some])
            best = np.lexsort((all_docs, -all_scores))[: self.k]
            self.scores[q], self.docs[q] = all_scores[best], all_docs[best]


def search_segment(doc_ids: np.ndarray, impacts: np.ndarray, queries: np.ndarray, best: Best) -> int:
    """Add a segment's documents to ``best``; returns how many had to be scored.

    ``impacts`` has a row per document and ``queries`` one per word, a column per
    query, with 1 for its words; words are ordered from the rarest on.
    """
    segment, scored, first = Segment(impacts), np.zeros(len(doc_ids), bool), 0
    while first < len(queries):
        most = segment.lists[first] + max(2 * len(doc_ids), CELLS // (len(queries) - first) // 2)
        last = max(first + 1, int(np.searchsorted(segment.lists, most, "right")) - 1)
        if segment.lists[last] > segment.lists[first]:
            word, doc, begin, maxima = segment.blocks(first, last)
            open_blocks = ((maxima @ queries[first:] >= best.least()) & (queries[word] > 0)).any(1)
            wanted = np.zeros(len(doc_ids), bool)
            wanted[doc[np.repeat(open_blocks, np.diff(begin, append=len(doc)))]] = True
            wanted &= ~scored
            if wanted.any():
                best.add(doc_ids[wanted], (impacts[wanted] @ queries).astype(np.int64))
                scored |= wanted
        first = last
    return int(scored.sum())


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``queries(item_id, text)``: item_id, rank from 1, doc_id and score.

    A word weighs floor(1000 ln((2N + 2) / (2 df + 1))), with N documents that have
    terms and df that have the word. A document with n terms, tf of them the word,
    scores the weight times 10**9 tf div (1000 tf + 20 m), where m is 50 plus 50 times
    n divided by the mean n, rounded down. Ties go to the smaller doc_id. Texts of one
    item_id count as one query. Null texts have no terms; no terms, no results.
    """
    items = queries.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id").distinct()
    dealt = items.select("item_id", F.floor((F.row_number().over(Window.orderBy("item_id")) - 1) / QUERIES).alias("round"))
    dealt = saved(queries.join(dealt, "item_id").select("item_id", "text", "round"), "queries")
    rounds = dealt.agg(F.max("round")).first()[0]
    out = docs.sparkSession.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for i in range(0 if rounds is None else rounds + 1):
        out = out.union(_search_round(docs, dealt.where(F.col("round") == i).toPandas(), out.schema["item_id"].dataType.simpleString(), k))
    return out


def _search_round(docs: DataFrame, queries, item_type: str, k: int) -> DataFrame:
    """``search`` for at most QUERIES items, given as a pandas table."""
    (_, texts), = text_slices(pa.array(queries["text"], pa.string()), most=1 << 62)
    spans = terms(texts)
    items, item = np.unique(queries["item_id"], return_inverse=True)
    vocabulary, word = np.unique(spans.hashes(), return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    asked = np.zeros((len(vocabulary), len(items)))
    asked[word, np.repeat(item, spans.counts())] = 1

    vectors = saved(document_vectors(docs, vocabulary), "document_vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(vectors, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    order = np.argsort(df, kind="stable")
    place = np.argsort(order)
    asked, weight = asked[order], weight[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, size = Best(len(items), k), max(64, CELLS // len(weight))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                words, counts = (np.frombuffer(b"".join(part[x].to_pylist()), "<i4").astype(np.int64) for x in ("words", "counts"))
                doc = np.repeat(np.arange(len(part)), [len(x) // 4 for x in part["words"].to_pylist()])
                norm = np.array([50 + 50 * n * n_docs // n_terms for n in part["n"].to_pylist()], np.int64)
                at = place[words]
                impacts = np.zeros((len(part), len(weight)))
                impacts[doc, at] = weight[at] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[doc]))
                search_segment(part["doc_id"].to_numpy(), impacts, asked, best)
        q, at = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(best.docs[q, at]), pa.array(best.scores[q, at])], ["query", "doc_id", "score"])

    found = vectors.mapInArrow(run, "query long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, x) for i, x in enumerate(items.tolist())], f"query long, item_id {item_type}")  # at most QUERIES rows
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
