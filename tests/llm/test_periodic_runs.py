"""Runs of repeated words, against a search of every start and period."""

from __future__ import annotations

import random

import numpy as np

from tillstream.llm.periodic_runs import collapse_repeats, periodic_runs, run_digests
from tillstream.llm.suffix_tree import CommonPrefixes, SuffixTree


def brute_runs(words, least=12):
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(2 * p, least):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def brute_text(words, runs):
    drop = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def made_words(rng, n, symbols):
    """Made-up words in which some passages repeat."""
    words = []
    while len(words) < n:
        passage = [f"w{rng.randrange(symbols)}" for _ in range(rng.randint(1, 9))]
        words += passage * rng.choice([1, 1, 2, 3, 7])
    return words[: n + rng.randint(0, 3)]


def test_common_prefixes_of_all_suffixes():
    rng = random.Random(1)
    for n in (1, 2, 3, 17, 60):
        text = [rng.randint(1, 2) for _ in range(n)]
        prefixes = CommonPrefixes(*SuffixTree(text).tour())
        pairs = [(a, b) for a in range(n + 1) for b in range(n + 1) if a != b]
        want = [next((k for k in range(n) if max(a, b) + k >= n or text[a + k] != text[b + k]), 0) for a, b in pairs]
        a, b = np.array(pairs).T
        assert prefixes.lengths(a, b).tolist() == want
        for falling in (False, True):
            key = lambda i: [(-x if falling else x) - 10 for x in text[i:]] + [-100]
            assert SuffixTree(text).tour(falling)[0].tolist() == sorted(range(n + 1), key=key)


def test_runs_equal_a_search_of_every_start_and_period():
    rng = random.Random(2)
    for least in (2, 5, 12):
        for _ in range(150):
            text = [rng.randint(1, rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 60))]
            assert [tuple(r) for r in periodic_runs(text, least).tolist()] == brute_runs(text, least), text


def test_documents_lose_their_repeats(spark):
    rng = random.Random(3)
    texts = [" ".join(made_words(rng, rng.randint(1, 150), s)) for s in (1, 2, 5, 50) for _ in range(30)]
    texts += ["", None, " \n", "a " * 11, "a " * 12, "\x1cé " * 30, "x y\tz\n" * 20_000, "unlike words only here"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "b " * 20, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = collapse_repeats(docs).collect()
    want = []
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 60_000, 3)] if len(words) == 60_000 else brute_runs(words)
        want.append((i, len(words), runs, brute_text(words, runs)))
    key = lambda r: (r[0] is None, r[0])
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in got), key=key) == sorted(want, key=key)


def test_digest_of_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 6 + "z " + "c " * 12), (2, "no runs")], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 12, 2, 6000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert run_digests(docs.where("doc_id > 5")).count() == 0
