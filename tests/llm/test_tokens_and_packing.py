"""Encoding, packing, storing and scanning tokens, against the tokenizer itself and exact round trips."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstream.llm.elias_fano import Offsets
from tillstream.llm.hashing import in_groups, token_hashes
from tillstream.llm.tier_packing import fill_windows, pack_documents
from tillstream.llm.token_scan import count_document_tokens
from tillstream.llm.token_store import block_starts, read_token_store, write_token_store
from tillstream.llm.tokens import TextEncoder, tokenizer_file

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {name: TextEncoder(tokenizer_file(name), max_words=50) for name in FILES}
# Made-up texts with odd white space, case, marks and control strings.
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x85", "\xa0", "\x1c", "\0", "a", "The", "'s", "é", "e\u0301", "İ", "ß", "3a", "_", ".", "!!", "<|endoftext|>", "</w>", "Ġ", "中文", "😀", "x²", "|"]
DOCS = [(0, "one two, three."), (1, None), (2, ""), (3, "word " * 9000), (4, "a\n\nb"), (4, "a\n\nb"), (None, "no id"), (7, "İ!!  x")]


def plain(name: str, text: str | None) -> list[int]:
    return ENCODERS[name].tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=20), max_size=5))
def test_encoding_equals_the_tokenizer(name, texts):
    assert [x.tolist() for x in ENCODERS[name].encode_all(texts)] == [plain(name, t) for t in texts]


def test_many_new_words_are_encoded_a_part_at_a_time(monkeypatch):
    own, sizes = TextEncoder(tokenizer_file(FILES[1])), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return ENCODERS[FILES[1]].tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(own, "tokenizer", Counted())
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(50)]
    assert [x.tolist() for x in own.encode_all(texts)] == [plain(FILES[1], t) for t in texts]
    assert len(sizes) > 1 and max(sizes) <= 256


def test_hashing_many_texts_takes_little_memory():
    texts = ["some words of a text " * 100] * 1000
    tracemalloc.start()
    hashed = sum(len(token_hashes(texts[part], fold_case=True, marks_apart=False)[0]) for part in in_groups(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashed == 500_000 and peak < 20 << 20


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 300), min_size=1, max_size=60))
def test_windows_are_full_and_hold_each_token_once(lengths):
    rows, sizes, rest = fill_windows(np.array(lengths), 64, 8, last=True)
    assert len(rest[0]) == 0 and all(s & (s - 1) == 0 for s in sizes.tolist())
    tokens = {(d, p) for d, start, n, _, _ in rows.tolist() for p in range(start, start + n)}
    places = {(s, p) for _, _, n, s, at in rows.tolist() for p in range(at, at + n)}
    assert len(tokens) == len(places) == sum(lengths) == sizes.sum() == rows[:, 2].sum()
    assert places == {(s, p) for s, size in enumerate(sizes.tolist()) for p in range(size)}


@settings(max_examples=200, deadline=None)
@given(steps=st.lists(st.integers(0, 5000), max_size=700))
def test_offsets_select_what_was_coded(steps):
    values = np.cumsum(steps, dtype=np.int64)
    coded = Offsets.encode(values)
    assert coded.select_range(0, len(values)).tolist() == values.tolist()
    for first, count in ((0, 256), (1, 255), (255, 2), (256, 300), (511, 1), (600, 1000)):
        assert coded.select_range(first, count).tolist() == values[first : first + count].tolist()
    assert [coded.select(i) for i in range(0, len(values), 97)] == values[::97].tolist()


def frame(spark, rows=DOCS):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, length string")


def test_packed_pieces_give_back_the_documents(spark):
    pieces = pack_documents(frame(spark), tokenizer_file(FILES[1]), step_windows=1).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.sum() == pieces.groupby("sequence_id").sequence_length.first()).all()
    for key, text in DOCS:
        own = pieces[pieces.doc_id.isna() if key is None else pieces.doc_id == key].sort_values("start", kind="stable")
        if key != 4:
            ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
            assert ids == [*plain(FILES[1], text), 2] and (own.doc_tokens == len(ids)).all()
    assert pack_documents(frame(spark, []), tokenizer_file(FILES[1])).count() == 0


def test_token_store_round_trip(spark, scratch):
    write_token_store(frame(spark), f"{scratch}/store", tokenizer_file(FILES[0]))
    stored = read_token_store(spark, f"{scratch}/store").join(block_starts(spark, f"{scratch}/store"), ["part", "block"])
    rows = sorted(stored.collect(), key=lambda r: r.block_start + r.start_in_block)
    ordered = sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0))
    assert [r.doc_id for r in rows] == [d[0] for d in ordered]
    assert [zlib.crc32(r.ids) for r in rows] == [zlib.crc32(np.array([*plain(FILES[0], t), 2], "<u4").tobytes()) for _, t in ordered]
    assert [r.block_start + r.start_in_block for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()


def test_documents_that_cross_files_are_counted_whole(spark, scratch):
    files = [[5, 6, 9, 7], [8, 8], [], [1, 9, 9, 4, 9], [3]]
    for i, ids in enumerate(files):
        np.array(ids, "<u2").tofile(f"{scratch}/part-{i}.bin")
    got = count_document_tokens(spark, scratch, end_id=9).orderBy("document").collect()
    assert [tuple(r) for r in got] == [(0, 0, 3, True), (1, 3, 5, True), (2, 8, 1, True), (3, 9, 2, True), (4, 11, 1, False)]
