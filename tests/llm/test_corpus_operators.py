"""Quality, duplicates, mixing, search, archives and chat, on small made-up rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tests.conftest import data_root, rows_of
from tillstream.llm import rotated_codes
from tillstream.llm.chat_log import conversation_digests, escape, format_conversations, parse, render, unescape
from tillstream.llm.near_duplicates import band_hashes, minima, near_duplicates, parity_bits, shingle_sets
from tillstream.llm.rotated_codes import nearest_vectors
from tillstream.llm.source_mix import mix_sources, mixed_documents
from tillstream.llm.target_resampling import resample_to_target
from tillstream.llm.text_outliers import text_quality, usual_documents
from tillstream.llm.web_archive import capture_index, merge_runs, write_archives
from tillstream.session import read_table

DOCS = "doc_id long, text string, lang string, source string, size string, doc string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def docs(spark, texts, sources=("s1", "s2", None)):
    rows = [(i, t, "en", sources[i % len(sources)], "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(n: int, words: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(900)}" for _ in range(words)) for _ in range(n)]


def repeated(text: str | None) -> int:
    words, seen, covered = WORD.findall(text or ""), {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        covered.update(p + k for p in places if len(places) > 1 for k in range(8))
    return len(covered)


def test_text_statistics_and_outliers(spark):
    usual = sentences(150, 40)
    odd = [None, "", "a b", "x " * 50, " ".join(["a b c d e f g h i"] * 2), "l\nl\n\nm\r\nl", " ".join(f"w{i}*** #" for i in range(60))]
    rows = text_quality(docs(spark, usual + odd, sources=("s",))).select("doc.*", "n_words", "n_repeat_words", "n_dup_lines", "base_failed", "kept").collect()
    assert [r.n_repeat_words for r in rows] == [repeated(r.text) for r in rows]
    assert all(r.kept for r in rows if r.doc_id < 150) and not any(r.kept for r in rows if r.doc_id >= 150)
    assert next(r.n_dup_lines for r in rows if r.text and r.text.startswith("l\n")) == 2
    assert text_quality(docs(spark, usual).limit(0)).count() == 0


def test_small_sources_and_rare_languages_are_judged(spark):
    usual, junk = sentences(170, 40), " ".join(f"w{i}*** #" for i in range(60))  # the junk is made up for the test
    groups = [("en", "large")] * 150 + [("en", "small")] * 10 + [("rare", "large")] * 9 + [(None, None)]
    rows = [(i, t, *g, "own", "own") for i, (t, g) in enumerate(zip(usual, groups))]
    rows += [(1000 + i, junk, *g, "own", "own") for i, g in enumerate(sorted(set(groups), key=str))]
    for table in (rows, rows[155:]):
        found = text_quality(spark.createDataFrame(table, DOCS)).select("doc.doc_id", "distance", "kept").collect()
        assert len(found) == len(table) and all(r.distance is not None for r in found)
        assert table is not rows or all(r.kept == (r.doc_id < 1000) for r in found)


def test_groups_are_broadcast_by_one_number(spark):
    table = spark.createDataFrame([(i, t, None, "s", "own", "own") for i, t in enumerate(sentences(30, 40))], DOCS)
    plan = text_quality(table)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"HashedRelationBroadcastMode\(List\((.*?)\),", plan)
    assert keys and all(re.fullmatch(r"input\[\d+, bigint, \w+\]", key) for key in keys)


def test_usual_documents_are_those_with_a_good_verdict(spark):
    texts = sentences(60, 40)
    junk = [None, "", "a b", "x " * 50, " ".join(f"w{i}*** #" for i in range(60))]  # made up for the test
    rows = [(i % 50, t, *g, "own", "own") for i, t in enumerate(texts + junk) for g in (("en", "s"), ("en", None), (None, "en"))]
    rows += rows[:5] + [(None, texts[0], "en", "s", None, None)]
    table = spark.createDataFrame(rows, DOCS).withColumn("key", F.lit(1)).withColumn("rejected_key", F.lit(2))
    want = text_quality(table).where("kept").select("doc.*")
    got = usual_documents(table)
    assert got.columns == table.columns and len(rows_of(got)) == 186
    assert rows_of(got) == rows_of(want)
    assert usual_documents(table.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = sentences(12, 80) + [None, "", "A b", "a B", "one two three four five"]
    for base in texts[:4]:
        for _ in range(12):
            words = base.split()
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(words))
    texts += [texts[0]] * 5
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates(docs(spark, texts)).select("doc.doc_id", "n_shingles", "component_id", "kept").orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]
    assert near_duplicates(docs(spark, texts).limit(0)).count() == 0


def with_own_ends(seed: int, *lengths: int) -> list[str]:
    """Texts of the same 95 words, each followed by so many of its own."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    start = words(95)
    return [" ".join(start + words(n)) for n in lengths]


def test_corpus_keeps_one_of_texts_that_are_four_fifths_alike(spark):
    table = docs(spark, with_own_ends(1, 10, 10) + with_own_ends(2, 13, 13))  # 82% and 78% alike
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, table, "").collect()) == [0, 2, 3]
    assert near_duplicates(table).where("kept").count() == 4


def test_texts_link_beside_a_central_text_that_links_with_neither(spark):
    texts = with_own_ends(16, 9, 8, 8)  # the last two are 85% alike, the first is 84% like either
    first, x, y = (set(band_hashes(minima(s), 8).tolist()) for s in shingle_sets(texts))
    assert x & y and x & y <= first and first & x - y and first & y - x  # the first is in all bands that the others share
    rows = near_duplicates(docs(spark, texts)).select("doc.doc_id", "component_id").orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [0, 1, 1]


def test_parity_sketch_bounds_the_difference():
    rng = np.random.default_rng(4)
    for size, changed in ((200, 5), (200, 23), (900, 90), (5000, 2000)):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        b = np.r_[a[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)]
        flipped = int(np.bitwise_count((parity_bits(a) ^ parity_bits(b)).view(np.uint64)).sum())
        assert flipped <= 2 * changed and (changed > 100 or flipped > 1.6 * changed)


def test_mix_reaches_targets_and_limits(spark):
    texts = [" ".join("w" * random.Random(i).randrange(1, 60)) for i in range(900)] + [None, ""]
    rows = mix_sources(docs(spark, texts)).select("doc.source", "size", "source_size", "target", "copies").collect()
    assert all(r.copies <= 2 for r in rows)
    for source in ("s1", "s2", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 2 * own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1
    mixed = mixed_documents(docs(spark, texts))
    assert mixed.columns == docs(spark, texts).columns and mixed.count() == sum(r.copies for r in rows)
    assert mix_sources(docs(spark, texts).limit(0)).count() == 0


def test_resampling_agrees_with_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")  # the smaller tables have too few labels to learn from half of them
    table, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    seen = labels.where("doc_id % 2 = 0")
    kept = resample_to_target(table, seen, carry=["doc_id"]).select("doc.doc_id", "kept")
    tested = kept.join(labels.where("doc_id % 2 = 1"), "doc_id")
    rate = {r.quality: r.rate for r in tested.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rate[1] >= 0.95 and rate[0] <= 0.2
    assert resample_to_target(table, labels.limit(0)).where("NOT kept").isEmpty()
    assert resample_to_target(docs(spark, [None, "", "a"]), labels).count() == 3


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((600, 16)).round(2)
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0]), (None, vectors[3].tolist()), (5, vectors[5].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 600, 50):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(600), far)) if i != query][:10]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits >= 0.98 * 120 and {r.query_id for r in got} == set(range(0, 600, 50))
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_vectors_in_many_groups_are_found_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rotated_codes, "VECTORS_PER_GROUP", 70)
    vectors = np.random.default_rng(6).standard_normal((500, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0)
    assert "Broadcast" not in found._jdf.queryExecution().toString()
    far = np.sqrt(((vectors[::10, None] - vectors[None]) ** 2).sum(2))
    want = {(10 * q, int(i)) for q, row in enumerate(far) for i in row.argsort()[1:11]}
    got = found.collect()
    assert len(got) == 500 and len({(r.query_id, r.vec_id) for r in got} & want) >= 490
    assert all(abs(r.score - far[r.query_id // 10, r.vec_id]) < 1e-12 for r in got)


def test_archives_round_trip(spark, scratch):
    html = ["<a>", None, "", "x\r\n\r\nWARC/1.0\r\n", "<a>", "é" * 3000, "<a>"]
    rows = [(i, None if i == 5 else f"http://www.Site{i % 2}.example/p?q={i}", "2001-01-01T00:00:00Z", h, "own") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, captured_at string, html string, digest string")
    write_archives(pages.drop("digest"), f"{scratch}/warc")
    found = capture_index(spark, f"{scratch}/warc").collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    assert {r.page_id: r.refers_to for r in found} == {0: None, 1: None, 2: 1, 3: None, 4: 0, 5: None, 6: 0}
    assert {r.page_id: r.payload_bytes for r in found} == {i: len((h or "").encode()) for i, h in enumerate(html)}


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for n in range(8):
        runs = [sorted((rng.randrange(20), rng.random()) for _ in range(rng.randrange(6))) for _ in range(n)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_chat_escaping_is_reversible():
    for text in ("", "\\", "</turn>", "\\</turn>", "\\\\<turn role=", "a\n</turn>\n", '<turn role="x">\n', "\\### Assistant: </turn> ok"):
        assert unescape(escape(text)) == text
        assert parse(render('us"er\n', text)[0]) == ('us"er\n', text)


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer that is generated anew, and an edited question.
    log = [
        (1, 0, 0, "message", "user", "helo"), (1, 0, 5, "edit", None, "hello"),
        (1, 1, 1, "message", "assistant", ""), (1, 1, 2, "delta", None, "bad"), (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "go"), (1, 1, 6, "delta", None, "od"),
        (2, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    got = format_conversations(events).orderBy("conv_id", "message").collect()
    assert [parse(r.formatted) for r in got] == [("user", "hello"), ("assistant", "good"), ("", "")]
    assert [r.formatted[r.loss_start : r.loss_end] for r in got] == ["", "good", ""]


def test_conversation_digests(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "</turn>é"), (1, 1, "assistant", None), (None, 0, "user", "x")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 8 and got[None].n_turns == 1
    assert got[1].loss_sha256 == hashlib.sha256("</turn>é".encode()).hexdigest()
