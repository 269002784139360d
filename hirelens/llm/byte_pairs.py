"""Byte-level BPE by joins: recursive queries merge token pairs until none is left.

Each task keeps the vocabulary's merges as a DuckDB table. The words of its texts
become rows of tokens, one byte each at first. A recursive query joins neighbours to
the merges and contracts each word's leftmost pair of the least rank, until no word
has a pair that merges. Texts repeat words, so a worker remembers what it encoded.
Decoding joins ids to their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import SPACES, Spans, Texts, text_slices

#: How texts are divided before pairs merge: contractions, letters, digits and other symbols, each with a space before, and white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Bytes up to which a word's steps are kept; longer ones are overwritten in place.
SHORT = 32
#: Bytes of words merged in one query, and words remembered before starting over; both bound a worker's memory.
QUERY_BYTES, MOST_WORDS = 1 << 18, 500_000

# All pairs of tokens that make a third. A merge is "early" if it can give rise to one of a lower rank that was not there before.
MERGES = """
CREATE TABLE merges AS
WITH pairs AS (
  SELECT l.id AS a, r.id AS b, t.id AS m
  FROM (SELECT id, bytes, unnest(range(2, 2 * octet_length(bytes), 2)) AS cut FROM vocabulary) t
  JOIN vocabulary l ON l.hex = left(hex(t.bytes), cut) JOIN vocabulary r ON r.hex = substr(hex(t.bytes), cut + 1)),
early AS (
  SELECT p.a, p.b FROM pairs p JOIN pairs t ON t.b = p.m AND t.m < p.m LEFT JOIN pairs s ON s.a = t.a AND s.b = p.a WHERE coalesce(s.m > p.m, true)
  UNION SELECT p.a, p.b FROM pairs p JOIN pairs t ON t.a = p.m AND t.m < p.m LEFT JOIN pairs s ON s.a = p.b AND s.b = t.b WHERE coalesce(s.m > p.m, true))
SELECT pairs.*, early.a IS NOT NULL AS early FROM pairs LEFT JOIN early USING (a, b)
"""

# Every step writes the words that changed anew; a word's last step is its encoding.
MERGE_SHORT = """
WITH RECURSIVE tokens(word, pos, id, step) AS (
  SELECT word, pos, id, 0 FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, id, lead(pos) OVER w AS next_pos, lead(id) OVER w AS next_id FROM tokens WINDOW w AS (PARTITION BY word ORDER BY pos)),
   first AS (
     SELECT word, min(m::BIGINT << 32 | pos) AS pair, arg_min(next_pos, m::BIGINT << 32 | pos) AS gone
     FROM pairs JOIN merges ON a = id AND b = next_id GROUP BY word)
   SELECT word, pos, CASE WHEN pos = pair & 4294967295 THEN (pair >> 32)::INT ELSE id END, step + 1
   FROM tokens JOIN first USING (word) WHERE pos <> gone))
SELECT word, id FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step) ORDER BY word, pos
"""

# As above, but one step contracts all places of a word's pair that cannot affect each other, and only the newest state is kept.
# Places affect each other if they overlap, or if the merge is early and they lie within two tokens' length.
MERGE_LONG = """
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
  SELECT word, pos, id FROM bytes
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, id, lead(id) OVER w AS next_id, row_number() OVER w AS n FROM tokens WHERE id IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY pos)),
   ranked AS (SELECT word, pos, id, n, m, early, min(m) OVER (PARTITION BY word) AS least FROM pairs LEFT JOIN merges ON a = id AND b = next_id),
   runs AS (
     SELECT *, max(CASE WHEN m = least THEN NULL ELSE n END) OVER w AS before,
            max(CASE WHEN m = least THEN pos END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
     FROM ranked WHERE least IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY pos)),
   chosen AS (
     SELECT word, pos, id, m, coalesce(m = least, false) AND (n - coalesce(before, 0)) % 2 = 1
            AND (NOT early OR last IS NULL OR pos - last > (SELECT 2 * max(octet_length(bytes)) FROM vocabulary)) AS merge FROM runs)
   SELECT word, pos, CASE WHEN merge THEN m WHEN lag(merge, 1, false) OVER (PARTITION BY word ORDER BY pos) THEN NULL ELSE id END FROM chosen))
SELECT word, id FROM tokens WHERE id IS NOT NULL ORDER BY word, pos
"""

DECODE = "SELECT text, list(bytes ORDER BY place) AS bytes FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text"


def word_groups(texts: Texts) -> Spans:
    """Pieces that begin where white space follows another character; ``SPLIT`` divides each as it divides the whole text."""
    data = texts.data
    solid = data > 0x20
    # The last bytes of white space beyond ASCII; the few other characters that end alike only make pieces longer.
    tail = np.isin(data[1:], [0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]) & np.isin(data[:-1], [0xC2, 0x9A, 0x80, 0x81])
    solid[1:] &= ~tail
    begins = np.zeros(len(data), bool)
    begins[1:] = SPACES[data[1:]] & solid[:-1]
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    start = np.flatnonzero(begins)
    return Spans(data, start, np.append(start[1:], len(data))[: len(start)], np.searchsorted(start, texts.offsets))


class BytePairs:
    """Encodes and decodes texts with a vocabulary given as ranks, a line with base-64 bytes and rank each."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
        self.db = duckdb.connect(config={"threads": 1})
        self.db.register("given", pa.table({"id": pa.array(tokens, pa.int32()), "bytes": pa.array(tokens.values(), pa.binary())}))
        self.db.execute("CREATE TABLE vocabulary AS SELECT *, hex(bytes) AS hex FROM given")
        self.db.execute(MERGES)
        single = {token[0]: rank for rank, token in tokens.items() if len(token) == 1}
        self.single = np.array([single[b] for b in range(256)], np.int32)
        self.forget()

    def _ask(self, sql: str, **tables: dict) -> pa.Table:
        for name, columns in tables.items():
            self.db.register(name, pa.table(columns))
        return self.db.sql(sql).to_arrow_table()

    def forget(self) -> None:
        self.known: dict[int, int] = {}  # places in ``first``, where the ids of each begin in ``ids``
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word, taken as a whole."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        for sql, some in ((MERGE_SHORT, np.flatnonzero(sizes <= SHORT)), (MERGE_LONG, np.flatnonzero(sizes > SHORT))):
            for part in np.split(some, np.flatnonzero(np.diff(np.cumsum(sizes[some]) // QUERY_BYTES)) + 1):
                if len(part):
                    n = sizes[part]
                    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    data = np.frombuffer(b"".join([words[i] for i in part]), np.uint8)
                    rows = self._ask(sql, bytes={"word": np.repeat(np.arange(len(part), dtype=np.int32), n), "pos": place.astype(np.int32), "id": self.single[data]})
                    of = np.searchsorted(rows["word"].to_numpy(), np.arange(1, len(part)))
                    for i, ids in zip(part, np.split(rows["id"].to_numpy().astype(np.uint32), of)):
                        out[i] = ids
        return out

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        groups = word_groups(texts)
        keys, at, inverse = np.unique(groups.hashes(), return_index=True, return_inverse=True)
        keys, data = keys.tolist(), texts.data.tobytes()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        split = [SPLIT.findall(data[groups.start[at[i]] : groups.end[at[i]]].decode()) for i in new]
        words = dict.fromkeys(word for some in split for word in some)
        ids = dict(zip(words, self.merge([word.encode() for word in words])))
        found = [ids[word] for some in split for word in some]
        ends = np.cumsum([0, *map(len, found)])[np.cumsum([len(some) for some in split], dtype=np.int64)]
        self.known.update(zip((keys[i] for i in new), range(len(self.known), len(self.known) + len(new))))
        self.first = np.append(self.first, self.first[-1] + ends)
        self.ids = np.concatenate([self.ids, *found])
        place = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[inverse]
        first, size = self.first[place], self.first[place + 1] - self.first[place]
        before = np.concatenate([[0], np.cumsum(size)])
        return self.ids[np.repeat(first - before[:-1], size) + np.arange(before[-1])], before[groups.of]

    def decode(self, ids: np.ndarray, of: np.ndarray) -> pa.Array:
        """The bytes of each text from its ids."""
        text = np.repeat(np.arange(len(of) - 1, dtype=np.int32), np.diff(of))
        rows = self._ask(DECODE, tokens={"text": text, "place": np.arange(len(ids), dtype=np.int32), "id": ids.astype(np.int32)})
        lists = rows["bytes"].combine_chunks()
        parts = lists.values.cast(pa.large_binary())
        ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) if len(parts) else np.zeros(1, np.int64)
        offsets = np.zeros(len(of), np.int64)
        offsets[1:] = ends[np.searchsorted(text, np.arange(len(of) - 1), "right")]
        return pa.Array.from_buffers(pa.large_binary(), len(of) - 1, [None, pa.py_buffer(offsets), parts.buffers()[2] or pa.py_buffer(b"")])


@functools.cache
def _coder(ranks: str) -> BytePairs:
    return BytePairs(ranks)


def _map(rows: DataFrame, change: Callable[[pa.RecordBatch], Iterator[tuple]], *more: str) -> DataFrame:
    """``rows`` as given by ``change``, which yields the columns of some of a batch's rows."""
    names = ["doc_id", *more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in change(batch):
                yield pa.RecordBatch.from_arrays([columns[0], *(x.cast(pa.binary()) for x in columns[1:])], names)

    return rows.mapInArrow(run, ", ".join(["doc_id long", *(f"{name} binary" for name in more)]))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` of ``docs(doc_id, text)``: the ids as little-endian unsigned 32-bit integers in a row.

    Null and empty texts have no ids. ``ranks`` is the path of a vocabulary that every executor can read.
    """
    def encode(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, texts in text_slices(batch["text"]):
            ids, of = _coder(ranks).encode(texts)
            data, offsets = ids.astype("<u4"), 4 * of.astype(np.int64)
            yield batch["doc_id"].slice(row, len(texts)), pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    return _map(docs.select(F.col("doc_id").cast("long"), "text"), encode, "ids")


def decode_ids(encoded: DataFrame, ranks: str, most: int = 1 << 18) -> DataFrame:
    """Add ``decoded``, the text's bytes, to rows of ``encode_texts``; about ``most`` ids are decoded together."""
    def decode(batch: pa.RecordBatch) -> Iterator[tuple]:
        column = batch["ids"].cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // 4 if len(column) else np.zeros(1, np.int64)
        ids, row = np.frombuffer(column.buffers()[2] or b"", "<u4"), 0
        while row < len(column):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
            yield batch["doc_id"].slice(row, last - row), column.slice(row, last - row), _coder(ranks).decode(ids[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
            row = last

    return _map(encoded.select("doc_id", "ids"), decode, "ids", "decoded")


def encoding_report(docs: DataFrame, ranks: str) -> DataFrame:
    """Each text's number of ids and digests of its ids and of what they decode to."""
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
