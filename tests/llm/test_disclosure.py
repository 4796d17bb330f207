"""Personal data against plain regular expressions; words that give it away; hidden texts."""

from __future__ import annotations

import random
import re

from tillstream.llm.disclosure import KINDS, disclosures, hide_spans, passes_luhn, personal_data, personal_data_report, sanitise

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_search(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            right = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15]
            if right[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_luhn():
    assert passes_luhn("4539148803436467") and not passes_luhn("4539148803436468")  # made-up numbers


def test_matches_equal_plain_regular_expressions():
    # Made-up strings of the characters that matter, and a few whole addresses and numbers.
    rng = random.Random(5)
    parts = ["a", "B.", "@", "@x.y", "c-d", "1", "25", "256", ".", "..", "1.2.3.4", "+", "+1", " ", "-", "(", ")", "4539 1488 0343 6467", "é", "\n", "%", "+49 (30) 1234567", "0007"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal_data(text) == plain_search(text), text


def test_long_texts_take_linear_time():
    n = 2_000_000
    for text in ("a" * n, "1" * n, "@" * n, "a@" * n, "1." * n, "+" * n, "+1 " * n, "+" + " " * n, "1.2.3." * 300_000, "a@b" * n):
        personal_data(text)


def made_documents():
    """Made-up prose of common words; in a fifth of the texts two rare names stand beside an address."""
    rng = random.Random(6)
    common = ["writes", "from", *(f"word{i}" for i in range(40))]
    prose = lambda n: " ".join(rng.choice(common) for _ in range(n))
    rows = [(i, f"{prose(30)} Vellarix Quorven writes from v.ell@mail.example {prose(30)}") for i in range(12)]
    rows += [(i, prose(300)) for i in range(12, 60)]
    rows += [(60, "Nobody asked vellarix, é quorven quorven!")]
    copied = f"{prose(20)} Quonsel has the number +49 (30) 1234567 {prose(20)}"
    return rows + [(i, copied) for i in range(61, 70)]


def test_words_that_disclose_an_address_are_hidden_everywhere(spark):
    rows = made_documents()
    text = dict(rows)
    rows += [(None, None), (None, ""), (61, text[61])]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, spans string").repartition(4)
    found = disclosures(docs).collect()
    assert len(found) == len(rows)
    shown = {r.doc_id: [(text[r.doc_id][s.start : s.end], KINDS[s.kind]) for s in r.spans] for r in found if r.doc_id is not None}
    for i in range(12):
        assert shown[i] == [("Vellarix", "removed"), ("Quorven", "generalised"), ("v.ell@mail.example", "email")]
    assert all(shown[i] == [] for i in range(12, 60))
    assert [kind for _, kind in shown[61]] == ["phone"]  # copies of one passage disclose no more
    hidden = [(r.doc_id, r.spans, r.text) for r in sanitise(docs).collect()]
    assert len(hidden) == len(rows)
    assert (60, "kept", "Nobody asked [removed], é q. q.!") in hidden
    assert all("[removed] Q. writes from [email]" in t for i, _, t in hidden if i is not None and i < 12)


def test_overlapping_spans_and_empty_tables(spark):
    span = lambda a, k, b: {"start": a, "kind": KINDS.index(k), "end": b}
    assert hide_spans("ab cdef gh", [span(0, "generalised", 2), span(3, "card", 6), span(4, "phone", 7)]) == "a. [card] gh"
    assert disclosures(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_report_counts_each_kind(spark, scratch):
    # Made-up addresses and numbers.
    rows = [(1, "+49 (30) 1234567 or +49 (30) 7654321"), (2, "a@b.example, c@d.example, 1.2.3.4"), (3, "4539 1488 0343 6467"), (4, None), (5, f"{'0' * 5000}.1.1.1")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = personal_data_report(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0, 0, 2), (2, 2, 1, 0, 0), (3, 0, 0, 1, 0), (4, 0, 0, 0, 0), (5, 0, 1, 0, 0)]
