"""How the tokens of two vocabularies correspond, over a whole corpus.

Copies are common, so texts are shuffled to bring equal ones together and each
distinct text is tokenized and aligned once. Tokens of both vocabularies that share
bytes are linked; a pair of ids counts as often as it is linked in the corpus, each
distinct text weighing as much as it has copies. Measures that need those counts are
summed per distinct text and joined to the documents by the text's digest.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import saved
from hirelens.llm.token_ids import BYTE_CHARS

#: Pairs with at least this share of all links are looked up without a shuffle. So there are at most 1 / SHARE of them.
SHARE = 1e-6
#: Texts aligned together, by characters; bounds a worker's memory.
TOGETHER = 1 << 19


@dataclass
class TokenBytes:
    """The bytes of each id of a vocabulary: those of ``i`` are ``data[of[i]:of[i + 1]]``."""

    data: np.ndarray
    of: np.ndarray

    @classmethod
    def of_tokens(cls, tokens: list[bytes]) -> TokenBytes:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])]))

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        return self.of[ids + 1] - self.of[ids]

    def join(self, ids: np.ndarray) -> np.ndarray:
        n = self.sizes(ids)
        return self.data[np.repeat(self.of[ids] - np.cumsum(n) + n, n) + np.arange(n.sum())]


class Tokenizers:
    """A byte-level vocabulary (A) and one of pieces with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        byte_of = {c: b for b, c in BYTE_CHARS.items()}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = TokenBytes.of_tokens([bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names])
        self.bytes_b = TokenBytes.of_tokens([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                             for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of a space and each text; B adds the space itself."""
        return [e.ids for e in self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)], self.b.encode(texts, num_threads=1)


@functools.cache
def _tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    of = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, of[-1]), of


#: Numbers below 2**16 in decimal, right-aligned with room for a byte after, and how many digits they have.
_SHOWN = np.array([list(b"%5d " % i) for i in range(1 << 16)], np.uint8)
_DIGITS = np.array([len(str(i)) for i in range(1 << 16)])


def _decimals(ids: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal and the byte after it, in a row; and where each begins."""
    shown = _SHOWN[ids]
    shown[:, 5] = after
    return shown[shown != ord(" ")], np.concatenate([[0], np.cumsum(_DIGITS[ids] + 1)])


def _counts(ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a token ends after so many bytes, and how many have ended by then."""
    marks = np.zeros(size + 1, bool)
    marks[ends] = True
    return marks, np.cumsum(marks, dtype=np.int32)


def align(texts: list[str], tokenizers: Tokenizers) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
    """For each text: number of A and B tokens, of groups, the groups as text, and the linked ids (A * 2**16 + B).

    A group ends where tokens of both end. A text has no tokens if it is empty, or if
    either vocabulary does not give a space and the text back.
    """
    lists_a, lists_b = tokenizers.encode(texts)
    (a, of_a), (b, of_b) = _flat(lists_a), _flat(lists_b)
    whole = np.frombuffer("".join(" " + t for t in texts).encode(), np.uint8)
    ends = np.cumsum([1 + len(t.encode()) for t in texts])
    joined_a, joined_b = tokenizers.bytes_a.join(a), tokenizers.bytes_b.join(b)
    if len(joined_a) != len(whole) or len(joined_b) != len(whole) or (joined_a != whole).any() or (joined_b != whole).any():
        if len(texts) > 1:
            half = len(texts) // 2
            yield from align(texts[:half], tokenizers)
            yield from align(texts[half:], tokenizers)
        else:
            yield 0, 0, 0, "", np.zeros(0, np.uint32)
        return
    end_a, end_b = np.cumsum(tokenizers.bytes_a.sizes(a)), np.cumsum(tokenizers.bytes_b.sizes(b))
    (ends_a, by_a), (ends_b, by_b) = _counts(end_a, len(whole)), _counts(end_b, len(whole))
    cuts = np.flatnonzero(ends_a | ends_b)
    links = (a[by_a[cuts - 1]] << 16 | b[by_b[cuts - 1]]).astype(np.uint32)
    both = ends_a & ends_b
    group_ends, groups_by = np.append(0, np.flatnonzero(both)), np.cumsum(both, dtype=np.int32)
    group_a, group_b = groups_by[end_a - 1], groups_by[end_b - 1]
    order = np.empty(len(a) + len(b), np.int64)  # A's tokens of a group stand before B's
    order[np.arange(len(a)) + by_b[group_ends[group_a]]] = np.arange(len(a))
    order[np.arange(len(b)) + by_a[group_ends[group_b + 1]]] = len(a) + np.arange(len(b))
    after = np.concatenate([np.where(both[end_a], ord("|"), ord(",")), np.where(both[end_b], ord(";"), ord(","))])[order]
    shown, shown_at = _decimals(np.concatenate([a, b])[order], after)
    bounds = np.append(0, ends)
    n_groups, cut_at, shown_at = np.diff(groups_by[bounds]), np.searchsorted(cuts, bounds, "right"), shown_at[of_a + of_b]
    for i, text in enumerate(texts):
        if text:
            yield (int(of_a[i + 1] - of_a[i]), int(of_b[i + 1] - of_b[i]), int(n_groups[i]),
                   shown[shown_at[i] : shown_at[i + 1] - 1].tobytes().decode(), links[cut_at[i] : cut_at[i + 1]])
        else:
            yield 0, 0, 0, "", np.zeros(0, np.uint32)


def align_texts(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = False) -> DataFrame:
    """One row per distinct text of ``docs(text)``: its digest (text_sha256), copies, n_a, n_b, n_groups, n_links,
    groups_sha256 (an empty text without tokens), links (little-endian 32-bit integers, A's id * 2**16 + B's id)
    and, ``with_groups``, the groups themselves.

    The paths name tokenizer files that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(path_a, path_b)
        for batch in batches:
            texts, start = batch["text"].to_pylist(), 0
            while start < len(texts):
                end, room = start + 1, TOGETHER - len(texts[start])
                while end < len(texts) and len(texts[end]) <= room:
                    room, end = room - len(texts[end]), end + 1
                n_a, n_b, n_groups, groups, links = zip(*align(texts[start:end], tokenizers))
                columns = [batch["text_sha256"].slice(start, end - start), batch["copies"].slice(start, end - start), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()),
                           pa.array([len(x) for x in links], pa.int64()), pa.array([g and hashlib.sha256(g.encode()).hexdigest() for g in groups]), pa.array([x.astype("<u4").tobytes() for x in links], pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(groups)] * with_groups], names)
                start = end

    schema = "text_sha256 string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary" + ", groups string" * with_groups
    names = [column.split()[0] for column in schema.split(", ")]
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    return texts.select("text", F.sha2("text", 256).alias("text_sha256"), "copies").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus, and whether no other A id is linked with its B id more often:
    ``(pair, count, is_best)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x, "<u4") for x in batch["links"].to_pylist()]
            weights = np.repeat(batch["copies"].to_numpy(), [len(x) for x in links])
            pairs, at = np.unique(np.concatenate([np.zeros(0, np.uint32), *links]), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(np.bincount(at, weights, len(pairs)).astype(np.int64))], ["pair", "count"])

    counts = saved(aligned.select("links", "copies").mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")), "pair_counts")
    best = counts.groupBy((F.col("pair") % 65536).alias("b")).agg(F.max("count").alias("most"))  # a row per id of B
    return counts.join(F.broadcast(best), F.col("pair") % 65536 == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def link_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per distinct text, the sum of its links' counts and how many of its links are best: ``(text, n_best, count_sum)``.

    Few pairs make up most links. Those with a share of at least SHARE are looked up
    where the texts lie; only the links of other pairs are shuffled, counted per text.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") >= F.lit(total * SHARE)).toPandas().sort_values("pair")  # at most 1 / SHARE rows
    pairs, count, is_best = common["pair"].to_numpy(np.int64), common["count"].to_numpy(np.int64), common["is_best"].to_numpy(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, links in zip(batch["text"].to_pylist(), batch["links"].to_pylist()):
                found, times = np.unique(np.frombuffer(links, "<u4").astype(np.int64), return_counts=True)
                at = np.minimum(np.searchsorted(pairs, found), max(len(pairs) - 1, 0))
                known = pairs[at] == found if len(pairs) else np.zeros(len(found), bool)
                at, rare = at[known], found[~known]
                rows = [np.append(rare, -1), np.append(times[~known], 0), np.append(np.zeros(len(rare), np.int64), (times[known] * is_best[at]).sum()), np.append(np.zeros(len(rare), np.int64), (times[known] * count[at]).sum())]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rare) + 1, key)), *(pa.array(x.astype(np.int64)) for x in rows)], ["text", "pair", "times", "n_best", "count_sum"])

    rows = saved(aligned.select("text", "links").mapInArrow(run, "text long, pair long, times long, n_best long, count_sum long"), "links")
    rare = rows.where("pair >= 0").join(counts.where(F.col("count") < F.lit(total * SHARE)), "pair").select("text", (F.col("times") * F.col("is_best").cast("long")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    return rows.where("pair < 0").select("text", "n_best", "count_sum").union(rare).groupBy("text").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of each of ``docs(doc_id, text)`` correspond: n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Null and empty texts, and those that a vocabulary cannot give back, have zeros and an empty digest.
    """
    aligned = saved(align_texts(docs, path_a, path_b).withColumn("text", F.monotonically_increasing_id()), "aligned_texts")
    measures = aligned.drop("links", "copies").join(link_measures(aligned, saved(pair_counts(aligned), "pair_counts")), "text", "left")
    keys = docs.select(F.col("doc_id").cast("long"), F.sha2("text", 256).alias("text_sha256"))
    numbers = [F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return keys.join(measures, "text_sha256", "left").select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
