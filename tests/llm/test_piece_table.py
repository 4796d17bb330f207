"""Fill-in-the-middle texts, against plain slicing of strings."""

from __future__ import annotations

import hashlib
import re

from tillstream.llm.piece_table import FORMS, PieceTable, arranged, fill_in_middle, restore_documents, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts with odd white space, sentinels and characters of several bytes.
TEXTS = ["", None, " ", "one", "a b  c\n", "\t\tähm €uro 😀 end ", "has <P> in it", "<", "a <S", "x\x1cy\x85z w", " lead", "word " * 200_000]


def expected(doc_id, text, percent=50):
    text = text or ""
    cuts = [0]
    for m in UNIT.finditer(text):
        cuts.append(m.end())
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(cuts) - 1
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((cuts[h1 % (n + 1)], cuts[h2 % (n + 1)]))
    if h4 % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_documents_are_cut_and_restored_as_strings_would_be(spark):
    rows = [(i, text, "extra") for i in range(0, 8) for text in TEXTS]
    rows = [(n, text, extra) for n, (_, text, extra) in enumerate(rows)] + [(5, "twice", "x"), (5, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha256 string").repartition(3)
    for percent in (50, 100):
        found = fill_in_middle(docs, percent=percent)
        got = sorted((r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.text, r.sha256) for r in found.collect())
        want = sorted((i, *expected(i, text, percent)) for i, text, _ in rows)
        assert [g[:-1] for g in got] == want
        assert all(hashlib.sha256(g[5].encode()).hexdigest() == g[6] for g in got)
        back = restore_documents(found).collect()
        assert sorted((r.doc_id, r.text) for r in back) == sorted((i, text or "") for i, text, _ in rows)
        assert all(hashlib.sha256(r.text.encode()).hexdigest() == r.restored_sha256 for r in back)
    assert {g[2] for g in got} == {"plain", "psm", "spm"}


def test_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    (row,) = fill_in_middle(spark.createDataFrame([(None, "some words here")], schema), percent=100).collect()
    assert row.doc_id is None and row.form in FORMS
    assert restore_documents(fill_in_middle(spark.createDataFrame([], schema))).count() == 0


def test_inverse_order_restores_every_form():
    parts = PieceTable.of(b"abcdef").cut(2, 4)
    assert arranged(parts, "psm").text() == b"<P>ab<S>ef<M>cd"
    assert arranged(parts, "spm").text() == b"<S>ef<P>ab<M>cd"
    assert all(restored(arranged(parts, form).text(), form).text() == b"abcdef" for form in FORMS)
