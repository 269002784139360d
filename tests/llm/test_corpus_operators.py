"""Corpus operators against brute force and round trips, on small made-up rows.

All texts, numbers, addresses and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import jaccard_join, license_scan, line_labels, mixing, packing, pseudonyms, secret_scan, simhash, url_filter, warc
from hirelens.llm.components import connected_components
from hirelens.llm.license_rules import GATE, PHRASES, license_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string"
WORDS = [a + b for a in ("ba", "co", "dé", "fu", "gi", "ho", "ß") for b in ("la", "mo", "ni", "ru", "")]


def made_up_texts():
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (3, 40, 120, 400, 900, 900)]
    near = []
    for text in base[1:]:
        for edits in (1, 3, 9):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            near.append(" ".join(words))
    odd = [None, "", " \n\t ", "a", "😀 é", base[2], base[2].upper(), base[3] + "\n" + base[3], "x " * 3000]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_every_operator_takes_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = line_labels.train_on_labels(none, spark.createDataFrame([], "doc_id long, quality int"))
    rules = spark.createDataFrame([("net/", "block", True)], "entry string, verdict string, is_rule boolean")
    for result in (license_scan.license_report(none), jaccard_join.similar_groups(none), jaccard_join.without_similar(none), packing.pack_documents(none, vocabulary),
                   warc.archive_pages(pages), url_filter.judge_urls(pages, rules), secret_scan.secret_report(none), line_labels.judge_quality(none, model),
                   line_labels.keep_good(none, model), simhash.fingerprint_report(none), mixing.mix_report(none), mixing.mix_documents(none), pseudonyms.pseudonymize(none, "k")):
        assert result.count() == 0


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_groups_equal_all_pairs(docs, n, percent):
    sets = {}
    for i, text in texts_of(docs).items():
        w = split(lower(text))
        sets[i] = {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in jaccard_join.without_similar(docs, n, percent).collect()} == {i for i in sets if group[i] == i}


def test_copies_bring_their_signatures_once(spark):
    text = " ".join(random.Random(3).choices(WORDS, k=200))
    rows = lambda copies: jaccard_join._signature_rows(spark.createDataFrame([(text,)] * copies, "text string").coalesce(1), 5, 80).count()
    assert rows(50) == rows(1) > 0


def test_long_texts_link_just_at_the_threshold(spark):
    rng, rows, expected = random.Random(3), [], {}
    for i, edits in enumerate((20, 60, 86, 88, 90, 100, 200)):
        words = [f"w{rng.randrange(10**9)}" for _ in range(4000)]
        other = list(words)
        for at in range(0, 40 * edits, 40) if edits <= 100 else range(0, 4000, 20):
            other[at + 10] = "changed"
        a, b = ({tuple(w[j : j + 5]) for j in range(3996)} for w in (words, other))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(other))]
        expected |= {2 * i: 2 * i, 2 * i + 1: 2 * i if 100 * len(a & b) >= 80 * len(a | b) else 2 * i + 1}
    assert expected[7] == 6 and expected[9] == 9
    assert {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == expected


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_license_phrases_and_suppression(spark):
    assert all(re.search(GATE.replace("(?i)", ""), p, re.I) for p, _ in PHRASES) and len(license_rules()) > 200
    texts = ["Under the MIT-License, UNDER the mit license.", "SPDX-License-Identifier: Apache-2.0", "GNU General Public License v3", "CC BY/NC 4.0", None, "no license at all"]
    rows = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (8, 2, 0, 4, "mit", "mit"), (6, 0, None, None, "", "apache-2"), (5, 0, None, None, "", "gpl-3"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (0, 0, None, None, "", ""), (4, 0, None, None, "", "")]


def matches_of(parsed):
    """Texts that a parsed pattern matches: all alternatives, with and without what is optional, and two symbols of each class."""
    texts = [""]
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            some = [chr(value)]
        elif kind == "IN":
            some = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value][:2]
        elif kind == "BRANCH":
            some = [t for branch in value[1] for t in matches_of(branch)]
        elif kind == "SUBPATTERN":
            some = matches_of(value[3])
        else:
            assert kind == "MAX_REPEAT"
            some = [t * n for n in {value[0], max(value[0], 1)} for t in matches_of(value[2])]
        texts = [a + b for a in texts for b in some]
    return texts


def test_all_matches_of_license_rules_pass_keyword_and_gate():
    for rule in license_rules():
        for text in matches_of(re._parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, text) and f" {rule.keyword} " in f" {text} " and re.search(GATE, text), (rule.label, rule.keyword, text)


def test_license_names_without_the_short_form(spark):
    texts = ["Creative Commons Attribution-ShareAlike 3.0 License", "the Beerware License"]
    rows = license_scan.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["cc-by-sa", "beerware"]


def test_usual_license_notices(spark):
    notices = {"Released under GPLv3.": "gpl-3", "GPL v2": "gpl-2", "the GNU GPL version 3": "gpl-3", "GNU LGPL 2.1": "lgpl-2.1", "It is MIT licensed": "mit", "License: MIT": "mit",
               'license = "Apache-2.0"': "apache-2", "BSD-3-Clause": "bsd-3-clause", "a license json file": "", "please cc by email": "", "CC BY 4.0": "cc-by", "the GNU GPL": "gpl",
               "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation": "mit",
               "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that": "bsd"}
    rows = license_scan.license_report(spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(notices.values())


def test_packing_places_every_token_once(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    tokenizer, texts, length = Tokenizer.from_file(vocabulary), texts_of(docs), 512
    placed = packing.pack_documents(docs, vocabulary, length)
    rows, sequences = placed.collect(), {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.packed_sequences(docs, placed, vocabulary, length).collect()}
    found = {i: {} for i in texts}
    for r in rows:
        piece = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        found[r.doc_id][r.start] = piece.tolist()
    for i, text in texts.items():
        assert [x for _, p in sorted(found[i].items()) for x in p] == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END]
    assert max(map(len, sequences.values())) <= length and sum(map(len, sequences.values())) == sum(r.length for r in rows)


def test_window_filling_is_best_possible():
    rng = random.Random(3)
    for _ in range(50):
        counts, room = {rng.randrange(1, 30): rng.randrange(1, 4) for _ in range(5)}, rng.randrange(0, 60)
        totals = {0}
        for size, n in counts.items():
            totals = {t + size * k for t in totals for k in range(n + 1)}
        chosen = packing.fill_window(counts, room)
        assert sum(k * v for k, v in chosen.items()) == max(t for t in totals if t <= room) and all(counts[k] >= v for k, v in chosen.items())


def test_archives_round_trip(spark):
    big = "<p>é" * 400
    pages = [(1, "http://a.example/", big), (5, "http://b.example/ x\r\n", big), (3, None, big), (4, "u", ""), (6, "u", ""), (7, "u", None), (8, "u", "small")]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("revisit", 5), 3: ("revisit", 5)} | {i: ("response", None) for i in (4, 5, 6, 7, 8)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert rows[i].record_type == "revisit" or rows[i].html == (html or "")


def test_longest_url_rule_decides(spark):
    rules = [("com/", "allow", True), ("example.com/en/", "block", True), ("casino.example.org", "block", False)]
    urls = {"http://www.Example.com/en/a": ("example.com/en/", "block"), "http://example.com/de/": ("com/", "allow"), "x://example.com": (None, "allow"),
            "http://m.casino.example.org?q": (None, "block"), "http://notcasino.example.org/": (None, "allow"), None: (None, "allow"), "example.com/en/": (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] * 2, "page_id int, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "entry string, verdict string, is_rule boolean")).collect()
    assert len(got) == 2 * len(urls) and all((r.rule, r.verdict) == urls[r.url] for r in got)


def test_secrets_and_random_strings(spark):
    rng = random.Random(1)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=60))
    text = f"é Token='abc' secret:token:abcdefgh api_key = 12345678 AKIA{'A1' * 8} {'0a' * 12} and {key} but not the-long-and-ordinary-name-aaaaaaaaaaaaaaaa-2024"
    row = secret_scan.secret_report(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).orderBy("doc_id").collect()
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in row[0].spans.split(","))]
    assert spans == [("assign", "api_key = 12345678"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12), ("random", key)]
    assert (row[0].n_assign, row[0].n_access, row[0].n_hex, row[1].spans) == (1, 1, 1, "") and row[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_random_keys_of_any_symbols_are_found(spark):
    # Made-up keys.
    rng = random.Random(4)
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(symbols, k=k)) for symbols in (lower + upper, lower, lower + upper + "0123456789+/") for k in (20, 24, 32) for _ in range(100)]
    ordinary = ["internationalization", "usr/share/doc/packages", "getElementsByTagNameNS", "the-long-and-ordinary-name", "INTERNATIONALIZATION", "MAX_CONNECTION_TIMEOUT", "12345678901234567890", "-" * 30, "Donaudampfschifffahrtsgesellschaft"]
    rows = secret_scan.secret_report(spark.createDataFrame(list(enumerate(keys + ordinary)), "doc_id int, text string")).orderBy("doc_id").collect()
    found = [r.spans != "" for r in rows]
    assert all(sum(found[i : i + 100]) >= 90 for i in range(0, len(keys), 100))
    assert [text for text, secret in zip(ordinary, found[len(keys) :]) if secret] == []


def test_few_ordinary_strings_count_as_secrets(spark):
    # Made-up identifiers, paths and compounds of ordinary words.
    rng = random.Random(7)
    words = "reduce value window count table group schema convert update session partition stream filter column output reader writer memory index remote order state".split()
    joined = [lambda w: "".join(w), lambda w: w[0] + "".join(x.title() for x in w[1:]), "_".join, "-".join, "/".join, lambda w: "_".join(w).upper(), lambda w: "-".join(w) + "-2024"]
    names = [name for i in range(2800) if len(name := joined[i % 7](rng.choices(words, k=5))) >= 20]
    one_each = secret_scan.secret_report(spark.createDataFrame(list(enumerate(names)), "doc_id int, text string"))
    assert len(names) > 2000 and one_each.where("spans <> ''").count() <= len(names) * 0.02
    assert secret_scan.secret_report(spark.createDataFrame([(1, " ".join(names))], "doc_id int, text string")).first().spans == ""


def test_extra_columns_of_any_name(spark):
    extra = [*"ticket target source_size copies times of threshold document col size best rule verdict host path entry".split(), "a.b"]
    docs = spark.createDataFrame([(i, "some words", "s", *extra) for i in range(3)], ", ".join(f"`{c}` {t}" for c, t in [("doc_id", "long"), ("text", "string"), ("source", "string"), *((c, "string") for c in extra)]))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {tuple(extra)}
    pages = docs.withColumn("url", F.lit("http://example.com/x"))
    judged = url_filter.judge_urls(pages, spark.createDataFrame([("example.com", "block", True)], "entry string, verdict string, is_rule boolean")).collect()
    assert [(r.host, r.path, r.rule, r.verdict, r.best, r.entry) for r in judged] == [("example.com", "/x", "example.com", "block", "best", "entry")] * 3


def test_unwanted_words_stand_alone(spark):
    pages = spark.createDataFrame([(f"http://{h}/",) for h in ("alphabets.org", "www.free-bets.example.com", "bets24.example", "Essex.example")], "url string")
    assert {r.entry for r in url_filter.unwanted_sites(pages).collect()} == {"free-bets.example.com", "bets24.example"}


def test_line_model_holds_out(spark):
    rng = random.Random(2)
    good = lambda: "\n".join(" ".join(rng.choices(WORDS, k=12)) + "." for _ in range(8))
    bad = lambda: "\n".join(" | ".join(rng.choices(WORDS, k=9)) + " ###" for _ in range(8))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_labels.train_on_labels(docs.where("doc_id < 150"), docs.where("doc_id < 150"))
    held = {r.doc_id: r.kept for r in line_labels.judge_quality(docs.where("doc_id >= 150"), model).collect()}
    assert sum(kept == bool(i % 2) for i, kept in held.items()) >= 0.95 * len(held)


def test_without_labels_only_the_rules_reject(spark):
    docs = spark.createDataFrame([(1, "\n".join(f"word{i} other{i} third{i} last{i}." for i in range(20))), (2, "too short"), (3, "again and again " * 50)], "doc_id long, text string")
    for labels in ([], [(99, 1)]):
        model = line_labels.train_on_labels(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.doc_id for r in line_labels.keep_good(docs, model).collect()] == [1]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(4)
    model = line_labels.LineModel(np.array([1.0]), rng.normal(size=(2, 2)))
    scores, of = rng.normal(size=(12, 1)) * 2, np.array([0, 5, 5, 12])
    got = model.content_lines(scores, of)
    for a, b in ((0, 5), (5, 12)):
        value = lambda path: sum(s * y for s, y in zip(scores[a:b, 0], path)) + sum(model.steps[x, y] for x, y in zip(path, path[1:]))
        paths = [[i >> j & 1 for j in range(b - a)] for i in range(1 << (b - a))]
        assert np.isclose(value(got[a:b].astype(int).tolist()), max(map(value, paths)))


def test_fingerprints_of_edited_texts_and_search(docs):
    texts = texts_of(docs)
    rows = simhash.fingerprint_report(docs, every=1).collect()
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for r in rows:
        text, n = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[: len(text) - n] + texts[following[r.doc_id]][:n]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if bits[r.doc_id]:
            assert r.n_near == sum((bits[r.doc_id] ^ x).bit_count() <= simhash.RADIUS for x in bits.values()) - 1
    assert len(rows) == len(texts)


def test_near_search_finds_edited_copies(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    rows = []
    for i in range(60):
        text = rng.choices(words, k=rng.choice((100, 300, 900)))
        edited = list(text)
        for at in range(20, len(text) - 20, 50):
            edited[at] = "changed"
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(edited))]
    found = simhash.fingerprint_report(spark.createDataFrame(rows, "doc_id long, text string"), every=1).collect()
    assert sum(r.n_near == 1 for r in found) >= 0.98 * len(rows)


def test_near_search_equals_a_scan():
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2, (400, 256), np.uint8)
    flipped = np.repeat(centres, 5, 0) ^ (rng.random((2000, 256)) < rng.choice([0.02, 0.1, 0.15], (2000, 1)))
    prints = np.packbits(flipped.astype(np.uint8), axis=1)
    for some in (prints, np.concatenate([prints[:50]] * 2)):
        for row, near in zip(some, simhash.NearSearch(some).near(some)):
            differ = np.bitwise_count(some ^ row).sum(1, dtype=int)
            assert near.tolist() == np.flatnonzero((differ > 0) & (differ <= simhash.RADIUS)).tolist()


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(0, 30), None if i % 10 == 0 else "big" if i % 10 < 8 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("big", "small", None)}
    got = mixing.mix_report(docs).join(docs, "doc_id").collect()
    total = sum(sizes.values())
    open_share = total - 3 * sizes[None] if total / 2 > 3 * sizes[None] else None
    for s in sizes:
        target, taken = next(r.target for r in got if r.source == s), sum(r.taken for r in got if r.source == s)
        assert abs(taken - target) <= 60 and target <= 3 * sizes[s] + 1e-6
    assert open_share is None or next(r.target for r in got if r.source is None) == 3 * sizes[None]
    assert abs(sum({r.source: r.target for r in got}.values()) - total) < 1e-3 and all(r.taken <= 3 * r["size"] for r in got)
    assert mixing.mix_documents(docs).where("text <> ''").count() == sum(r.taken // r["size"] for r in got if r["size"])


def test_pseudonyms_keep_format_and_links(spark):
    text = "Call +1 (555) 123-4567 or 4111 1111 1111 1111 on 2024-02-28, not 2024-02-30; a.b@c.example.com from 10.0.0.1; order 123456789012"
    out = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    assert out[0] == out[1] and out[2:] == [None, ""] and "2024-02-30" in out[0] and "order 123456789012" in out[0]
    for secret in ("123-4567", "4111", "2024-02-28", "a.b@c", "10.0.0.1"):
        assert secret not in out[0]
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \d{4} \d{4} \d{4} \d{4} on \d{4}-\d\d-\d\d, .*", out[0])


def test_dates_with_single_digits_are_replaced_and_linked(spark):
    pairs = [("3/4/1985", "03/04/1985"), ("4.3.1985", "04.03.1985"), ("2024-2-8", "2024-02-08"), ("31/1/1985", "31/01/1985")]
    texts = [f"born {date}." for pair in pairs for date in pair] + ["not 2024-2-30 or 13/13/1985"]
    out = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    assert out[:-1:2] == out[1::2] and not set(out[:-1]) & set(texts) and out[-1] == texts[-1]


def test_personal_data_side_by_side(spark):
    # All made up; the card numbers only have right check digits.
    values = ["+1 (555) 123-4567", "4111111111111111", "4111 1111 1111 1111", "10.20.30.40", "2024-02-28", "+49 30 1234567", "123-45-6789", "a.b@c.example.com", "030 1234 5678", "12/31/1999", "3/4/1985", "4.3.1985", "2024-2-8"]
    texts = values + [f"{a} {b}" for a in values for b in values] + ["2019 2020 2021 2022", "12 of 4000 and 3.5"]
    out = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()]
    alone = dict(zip(values, out))
    assert all(a != b for a, b in alone.items())
    assert out[len(values) : -2] == [f"{alone[a]} {alone[b]}" for a in values for b in values] and out[-2:] == texts[-2:]


def test_permuted_digits_are_one_to_one(spark):
    all_numbers = spark.range(1000).selectExpr("lpad(id, 3, '0') AS d")
    assert all_numbers.select(pseudonyms.permute_digits(all_numbers.d, "key").alias("p")).distinct().where("length(p) = 3").count() == 1000
