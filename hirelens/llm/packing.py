"""Pack tokenized documents into sequences of one length with little padding.

Documents are cut into full sequences and a rest. Rests are combined by the minimum
bin slack method: for the longest rest that is left, a subset-sum table, kept as the
bits of one integer per length, shows which totals the others can reach; the largest
total that fits is taken and the lengths behind it are read back. Only how many rests
have each length matters for that, so the same choice serves as many sequences as the
counts allow. The plan has at most one choice for each length, however many documents
there are, and documents find their places in it by their rank among equal lengths.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.storage import saved
from hirelens.llm.text_arrays import text_slices
from hirelens.llm.token_ids import WordEncoder

LENGTH = 4096
#: The id that ends each document.
END = 2


@functools.cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, vocabulary: str, length: int = LENGTH, with_ids: bool = False, ids_type: str = "<u4") -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut each document into pieces of ``length`` ids and a rest.

    Each document ends with the id END; null text has only that. Returns doc_id,
    start, length, ids_crc32 (of the ids as little-endian 32-bit integers) and
    doc_tokens, and ``with_ids`` the ids as integers of ``ids_type``. ``vocabulary`` is the path of
    a tokenizer file that every executor can read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for row, texts in text_slices(batch["text"]):
                ids, of = encoder.encode(texts)
                columns = [[] for _ in range(6)]
                for i in range(len(texts)):
                    own = np.append(ids[of[i] : of[i + 1]], np.uint32(END)).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length].tobytes()
                        for column, value in zip(columns, (doc_ids[row + i], start, len(piece) // 4, zlib.crc32(piece), len(own), own[start : start + length].astype(ids_type).tobytes() if with_ids else None)):
                            column.append(value)
                arrays = [*(pa.array(x, pa.int64()) for x in columns[:5]), *([pa.array(columns[5], pa.binary())] if with_ids else [])]
                yield pa.RecordBatch.from_arrays(arrays, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, ", ".join(f"{x} {'binary' if x == 'ids' else 'long'}" for x in names))


def fill_window(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many rests of which length come closest to ``room`` without exceeding it."""
    reachable, steps, mask = 1, [], (1 << (room + 1)) - 1
    for size in sorted((x for x in counts if x <= room), reverse=True):
        before, left, some = reachable, min(counts[size], room // size), 1
        while left:
            now = min(some, left)
            reachable |= reachable << (size * now) & mask
            left, some = left - now, some * 2
        steps.append((size, before))
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for size, before in reversed(steps):
        while not before >> total & 1:
            total -= size
            chosen[size] = chosen.get(size, 0) + 1
    return chosen


def packing_plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Places for rests: (length, first rank, first sequence, rests of the length in each sequence, offset there, number of sequences)."""
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        chosen = fill_window({k: v for k, v in others.items() if v}, length - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // v for k, v in chosen.items()), 0
        for size, each in sorted(chosen.items(), reverse=True):
            plan.append((size, used[size], sequence, each, offset, times))
            used[size] += each * times
            left[size] -= each * times
            offset += size * each
            if not left[size]:
                del left[size]
        sequence += times
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counted from 0 within each length, without bringing a length to one task."""
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(512))
    dealt = pieces.withColumn("deal", group)
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "deal").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy("length", "deal").orderBy("doc_id", "start", "ids_crc32")
    return dealt.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "deal"]).withColumn("rank", F.col("rank") + F.col("before")).drop("deal", "before")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``length`` tokens; all other columns stay.

    Sequences are filled without gaps from offset 0. Needs the columns doc_id, start,
    length and ids_crc32, which order pieces of equal length; pieces that agree in
    all of them are interchangeable. No pieces give no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``length`` rows
    plan = np.array(packing_plan(counts, length), np.int64).reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            size, rank = (batch[x].to_numpy(zero_copy_only=False).astype(np.int64) for x in ("length", "rank"))
            _, first, sequence, each, offset, _ = plan[np.searchsorted(keys, size << 48 | rank, "right") - 1].T
            at = rank - first
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in columns), pa.array(sequence + at // each), pa.array(offset + at % each * size)], [*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _ranked(pieces).select(*columns, F.col("rank").cast("long")).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Where each piece of each document of ``docs(doc_id, text)`` lies: the columns of ``token_pieces`` with sequence_id and offset."""
    return pack(saved(token_pieces(docs, vocabulary, length), "token_pieces"), length)


def training_sequences(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """Sequences to train on, of at most ``length`` tokens: sequence_id, n_tokens, ids (little-endian unsigned 16-bit
    integers in order, not padded) and parts, the pieces in order: doc_id, start and length.

    Every row of ``docs(doc_id, text)`` is packed, so a document that a mix takes three
    times appears three times; the ids travel with their piece, not by doc_id. The
    vocabulary must not have more than 65,536 tokens.
    """
    placed = pack(saved(token_pieces(docs, vocabulary, length, with_ids=True, ids_type="<u2"), "token_pieces"), length)
    parts = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + x["length"]).alias("n_tokens"),
                        F.unhex(F.array_join(F.transform("parts", lambda x: F.hex(x["ids"])), "")).alias("ids"),
                        F.transform("parts", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["start"].alias("start"), x["length"].alias("length"))).alias("parts"))


def packed_sequences(docs: DataFrame, placed: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """The sequences themselves, as sequence_id and the ids in order: little-endian 32-bit integers, not padded.

    ``placed`` is what ``pack_documents`` returned for the same documents, whose ids must be distinct.
    """
    pieces = token_pieces(docs, vocabulary, length, with_ids=True).select("doc_id", "start", "ids")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda x: x["ids"])
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part))
    return placed.select("doc_id", "start", "sequence_id", "offset").join(pieces, ["doc_id", "start"]).groupBy("sequence_id").agg(joined.alias("ids"))
