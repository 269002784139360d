"""Personal data in further notations. All values are made up; account numbers only have right check digits."""

import re

from hirelens.llm import pseudonyms

LINKED = [
    ["1985-03-04", "1985-03-04T10:00:00Z", "1985/03/04", "1985/3/4"], ["March 4, 1985", "Mar 4, 1985"], ["4 March 1985", "4 Mar 1985"], ["04-03-1985", "4-3-1985"],
    ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"], ["GB82 WEST 1234 5698 7654 32"], ["5551234567", "555-123-4567", "(555) 123-4567"],
    ["SSN: 123 45 6789", "SSN: 123-45-6789"], ["2001:db8:0:0:0:0:0:1", "2001:DB8::1"], ["fe80::1ff:fe23:4567:890a"], ["jörg.müller@exämple.de"], ["用户@例え.jp"]]


def test_every_notation_is_replaced_and_spellings_stay_linked(spark):
    texts = [text for group in LINKED for text in group]
    out = dict(zip(texts, (r.text for r in pseudonyms.pseudonymize(spark.createDataFrame([(i, f"see {t}, ok") for i, t in enumerate(texts)], "doc_id int, text string"), "key").orderBy("doc_id").collect())))
    for group in LINKED:
        assert all(out[text] != f"see {text}, ok" for text in group), group
        plain = {re.sub(r"T10:00:00Z|[^0-9A-Za-z]", "", re.sub("([A-Z][a-z]{2})[a-z]+", r"\1", out[text])) for text in group}
        assert len(plain) == 1, (group, plain)
    account = re.search("DE[0-9]{20}", out["DE89370400440532013000"])[0]
    assert int(account[4:] + "1314" + account[2:4]) % 97 == 1


def test_ordinary_texts_stay(spark):
    texts = ["std::vector and a::b", "at 10:20:30 in room 4", "May 2024 had 31 days", "order 123456789012", "AB12 CDEF GHIJ KLMN", "version 1.2.3-4", "2024-02-30Today", "1700000000"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts
