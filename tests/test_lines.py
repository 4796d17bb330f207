"""Text-line jobs against plain-Python versions: tokens, folded words, sketches, pairs, keyed lines."""

from __future__ import annotations

import glob
import os
import unicodedata
from collections import Counter

import pytest
import regex

from tests.conftest import assert_same_rows
from tillstream.operators import lines as ln
from tillstream.operators import words as wd
from tillstream.plans import lines
from tillstream.session import read_table

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def folded_counts(values):
    c = Counter()
    for v in values:
        for w in WORD.findall(v):
            c[unicodedata.normalize("NFC", w).lower()] += 1
    return c


@pytest.fixture(scope="module")
def received(spark, tables):
    return [r.value for r in read_table(spark, tables, "socket_lines").select("value").collect()]


def test_folded_word_counts_against_python(spark, tables, received):
    expected = folded_counts(received)
    got = {r.word: r["count"] for r in lines.word_count_folded(spark, tables).collect()}
    assert got == dict(expected)


def test_folding_laws(spark):
    # Made-up lines mixing case, punctuation and both Unicode forms of the same word.
    values = ["Caf\u00e9, CAF\u00c9! cafe\u0301 caf\u00e9", "na\u00efve NA\u00cfVE\tnai\u0308ve \U0001f642 x2 X2"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.word: r["count"] for r in wd.folded_word_counts(df).collect()}
    assert got == {"caf\u00e9": 4, "na\u00efve": 3, "x2": 2}


def test_top_words_order_and_ranks(spark, tables, received):
    expected = sorted(folded_counts(received).items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.rank, r.word, r["count"]) for r in lines.top_words(spark, tables).orderBy("rank").collect()]
    assert got == [(i + 1, w, c) for i, (w, c) in enumerate(expected)]


def test_frequent_word_bounds(spark, sf001, received):
    exact = folded_counts(received)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in lines.approx_word_frequency(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, est in got.items():
        assert exact[w] >= 0.0005 * n, w
        assert abs(est - exact[w]) <= 0.0005 * n, (w, est, exact[w])


def test_token_split_gives_lines_back(spark, tables):
    toks = lines.line_token_split(spark, tables).collect()
    by_line = {}
    for t in toks:
        by_line.setdefault(t.line_id, []).append((t.pos, t.token))
    original = {r.line_id: r.value for r in read_table(spark, tables, "socket_lines").collect()}
    assert by_line.keys() == original.keys()
    for lid, parts in by_line.items():
        assert " ".join(t for _, t in sorted(parts)) == original[lid]


def pair_python(value):
    tokens = value.split(" ")
    if len(tokens) < 2:
        return None, "missing_number"
    second = tokens[1]
    if not regex.fullmatch(r"-?[0-9]+", second) or not (-(2**63) <= int(second) < 2**63):
        return None, "bad_number"
    return (tokens[0], int(second)), None


def test_pairs_and_rejects_against_python(spark, tables):
    src = read_table(spark, tables, "pair_lines").collect()
    ok, bad = [], []
    for r in src:
        pair, reason = pair_python(r.value)
        if pair:
            ok.append((r.line_id, pair[0], pair[1], f"('{pair[0]}', {pair[1]})"))
        else:
            bad.append((r.line_id, reason, r.value))
    assert_same_rows([tuple(r) for r in lines.pair_lines(spark, tables).collect()], ok)
    assert_same_rows([tuple(r) for r in lines.pair_line_rejects(spark, tables).collect()], bad)


def test_pair_export_writes_one_file_and_refuses_existing_path(spark, scratch):
    # Made-up pair lines, including ones that do not parse.
    df = spark.createDataFrame([(1, "Lily 23"), (2, "Jack  29"), (3, "O'Neil -8 x"), (4, "Mary")], "line_id long, value string")
    pairs = ln.parse_pairs(df)
    out = f"{scratch}/pairs"
    lines.export_pairs(pairs, out)
    files = [f for f in glob.glob(f"{out}/part-*") if os.path.getsize(f) > 0]
    assert len(files) == 1
    assert sorted(open(files[0], encoding="utf-8").read().splitlines()) == ["('Lily', 23)", "('O'Neil', -8)"]
    with pytest.raises(Exception):
        lines.export_pairs(pairs, out)
    with pytest.raises(Exception, match="unparsable pair line"):
        ln.parse_pairs(df, strict=True).collect()


def test_keyed_lines_split_at_first_separator(spark, tables):
    src = read_table(spark, tables, "console_lines").collect()
    got = {r.line_id: (r.key, r.value) for r in lines.keyed_console_produce(spark, tables).collect()}
    for r in src:
        key, value = got[r.line_id]
        if ":" in r.line:
            assert (key, value) == tuple(r.line.split(":", 1))
            assert key + ":" + value == r.line
        else:
            assert (key, value) == (None, r.line)
