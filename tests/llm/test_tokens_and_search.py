"""Token encoding, alignment, search and the pipeline against public tokenizers and plain Python.  All texts are made up."""

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from hirelens.llm import byte_pairs, lexical_search, packing, token_alignment
from hirelens.llm.token_ids import BYTE_CHARS

SCHEMA = "doc_id long, text string, bytes int, score int, pair int"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(symbols, n):
    rng = random.Random(n)
    return [None, "", " ", "a", "a", "  b  c ", "▁x", "<s> </s> <|endoftext|>", "é漢字😀 x\n\ny", "\x00a", "ﬁ", "it's I'LL 12 345", "a" * 3000, "é  \u0085 b　 c", "=" * 70 + " end",
            "".join(rng.choices("etaoin", k=900))] + ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(n)]


def table(spark, texts):
    """Rows with extra columns named like those that the operators use."""
    return spark.createDataFrame([(i, t, 0, 0, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_byte_pairs_equal_tiktoken(spark):
    import tiktoken
    with open(path("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts(" ab cé \n\t  ’'s1,.漢😀\x1c", 600)
    rows = {r.doc_id: r for r in byte_pairs.encoding_report(table(spark, texts), path("byte_bpe_50k.tiktoken")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert (rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()), text
    assert byte_pairs.encoding_report(table(spark, []), path("byte_bpe_50k.tiktoken")).count() == 0


def all_links(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_model, b_model = Tokenizer.from_file(path("byte_bpe_50k.json")), SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    a_model.encode_special_tokens, byte_of = True, {c: b for b, c in BYTE_CHARS.items()}
    found, counts = {}, collections.Counter()
    for i, text in enumerate(texts):
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        of_a = [bytes(byte_of[c] for c in a_model.id_to_token(x)) for x in a]
        of_b = [bytes([int(b_model.id_to_piece(x)[3:5], 16)]) if b_model.is_byte(x) else b_model.id_to_piece(x).replace("▁", " ").encode() for x in b]
        if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            continue
        end_a, end_b = (np.cumsum([len(x) for x in of]).tolist() for of in (of_a, of_b))
        links = [(x, y) for x, e, t in zip(a, end_a, of_a) for y, f, u in zip(b, end_b, of_b) if e - len(t) < f and f - len(u) < e]
        cuts = [0, *sorted({*end_a} & {*end_b})]
        groups = ["|".join(",".join(str(x) for x, e in zip(ids, ends) if lo < e <= hi) for ids, ends in ((a, end_a), (b, end_b))) for lo, hi in zip(cuts, cuts[1:])]
        found[i] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
        counts.update(links)
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return {i: (*f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for i, f in found.items()}


@pytest.mark.parametrize("share", [1e-6, 1e-3, 2])
def test_alignment_equals_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "SHARE", share)  # which pairs are looked up without a shuffle changes nothing
    texts = [t for t in odd_texts("ab cé \n\t’'s1,.漢😀the ", 60) if len(t or "") < 1000] * 2
    expected = all_links(texts)
    rows = token_alignment.alignment_report(table(spark, texts), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: expected.get(i, (0,) * 6 + ("",)) for i in range(len(texts))}
    assert token_alignment.alignment_report(table(spark, []), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0


def score_all(docs, items, k):
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    tf = {i: collections.Counter(words(t)) for i, t in docs}
    n, df = {i: sum(c.values()) for i, c in tf.items()}, collections.Counter(w for c in tf.values() for w in c)
    some, total, out = sum(x > 0 for x in n.values()), sum(n.values()), set()
    for item in {i for i, _ in items if i is not None}:
        asked, scores = {w for i, t in items if i == item for w in words(t)}, []
        for i, c in tf.items():
            m = 50 + 50 * n[i] * some // total
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in asked if c[w])
            scores += [(-score, i)] * (score > 0)
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])}
    return out


@pytest.mark.parametrize("cells, queries", [(1 << 22, 1000), (1 << 13, 7)])
def test_search_equals_scoring_all(spark, monkeypatch, cells, queries):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    rng = random.Random(3)
    words = ["wörd", "the", "The", "a1", "x", "zz", *(f"t{i}" for i in range(60))]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40), weights=[1 / (1 + j) for j in range(66)])) for _ in range(900)] + [None, "", "-- !", "the,the;the", "zz " * 5000]
    texts += [texts[5]] * 70
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(20)] + [(30, None), (31, "nowhere"), (32, ""), (1, "zz t5"), (None, "the")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    rows = [tuple(r) for r in lexical_search.search(table(spark, texts), asked).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == score_all(list(enumerate(texts)), items, 50)
    assert lexical_search.search(table(spark, []), asked).count() == 0 == lexical_search.search(table(spark, texts), asked.limit(0)).count()


def test_blocks_below_the_bound_are_skipped():
    rng = np.random.default_rng(1)
    topic, words = rng.integers(0, 20, 4000), np.arange(300)
    likely = np.where(words % 20 == topic[:, None], 0.4, 0.002)  # documents of a topic share words
    impacts = np.where(rng.random((4000, 300)) < likely, rng.integers(1000, 2000, (4000, 300)), 0).astype(float)
    queries = np.zeros((300, 5))
    for q in range(5):
        queries[words % 20 == q, q] = 1
    best = lexical_search.Best(5, 10)
    scored = sum(lexical_search.search_segment(np.arange(i, i + 1000), impacts[i : i + 1000], queries, best) for i in range(0, 4000, 1000))
    assert scored < 2000
    for q in range(5):
        scores = (impacts @ queries[:, q]).astype(int)
        assert best.docs[q].tolist() == np.lexsort((np.arange(4000), -scores))[:10].tolist()


def test_pipeline_ends_in_the_tokens_of_its_documents(spark, tmp_path):
    from tokenizers import Tokenizer
    tokenizer, rng = Tokenizer.from_file(path("word_bpe_49k.json")), random.Random(7)
    text = lambda: "\n".join(" ".join("".join(rng.choices("abdeilnorst", k=rng.randrange(3, 9))) for _ in range(12)) + "." for _ in range(rng.choice((8, 40, 400))))
    texts = {i: text() for i in range(40)}
    rows = [(i, t, "en", "small" if i % 8 == 0 else "large", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END] for i, t in texts.items()}

    def tokens_of(sequences):
        taken = collections.Counter()
        for r in sequences.collect():
            ids, at = np.frombuffer(r.ids, "<u2").tolist(), 0
            assert len(ids) == r.n_tokens <= packing.LENGTH
            for part in r.parts:
                assert ids[at : at + part.length] == expected[part.doc_id][part.start : part.start + part.length]
                at, taken[part.doc_id, part.start] = at + part.length, taken[part.doc_id, part.start] + 1
            assert at == len(ids)
        return taken

    thrice = tokens_of(packing.training_sequences(docs.union(docs).union(docs), path("word_bpe_49k.json")))
    assert thrice == {(i, start): 3 for i, ids in expected.items() for start in range(0, len(ids), packing.LENGTH)}
    mixed = tokens_of(corpus_pipeline.run(spark, str(tmp_path)))
    assert max(mixed.values()) > 1 and {i for i, _ in mixed} <= set(texts)
