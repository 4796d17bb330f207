"""Column functions: literal separators, UTF-8 repair, keyed-line parts and tuple text."""

from __future__ import annotations

from tillstream.functions import format_keyed_line, format_pair, keyed_parts, split_tokens, utf8_is_valid, utf8_text


def test_separators_are_literal_even_when_regex_special(spark):
    df = spark.createDataFrame([("a.b..c|d",)], "v string")
    row = df.select(split_tokens("v", ".").alias("dot"), split_tokens("v", "|").alias("bar"),
                    split_tokens("v", "..").alias("two")).first()
    assert row.dot == ["a", "b", "", "c|d"]
    assert row.bar == ["a.b..c", "d"]
    assert row.two == ["a.b", "c|d"]


def test_utf8_repair_matches_python(spark):
    # Deliberately broken byte strings, made up for this test.
    values = [b"ok", b"bad \xff byte", b"cut \xe2\x82", b"\xc3\xa9t\xc3\xa9", b"", None]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [(r.t, r.ok) for r in df.select(utf8_text("v").alias("t"), utf8_is_valid("v").alias("ok")).collect()]
    want = []
    for v in values:
        if v is None:
            want.append((None, None))
            continue
        try:
            v.decode("utf-8")
            ok = True
        except UnicodeDecodeError:
            ok = False
        want.append((v.decode("utf-8", "replace"), ok))
    assert got == want


def test_keyed_parts_and_renderings(spark):
    df = spark.createDataFrame([("k:v:w",), (":v",), ("k:",), ("none",), ("",)], "line string")
    parts = keyed_parts("line", ":")
    rows = df.select(parts["key"].alias("k"), parts["value"].alias("v")).collect()
    assert [(r.k, r.v) for r in rows] == [("k", "v:w"), ("", "v"), ("k", ""), (None, "none"), (None, "")]
    rendered = df.select(format_keyed_line(parts["key"], parts["value"]).alias("x")).collect()
    assert [r.x for r in rendered] == ["k:v:w", ":v", "k:", "null:none", "null:"]
    pair = spark.createDataFrame([("O'Ne", -3)], "n string, k bigint").select(format_pair("n", "k").alias("t")).first()
    assert pair.t == "('O'Ne', -3)"
