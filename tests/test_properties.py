"""Properties over generated rows: JSON round trips, flattening and counting laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillstream.functions.json import encode_json_bytes, parse_json
from tillstream.operators import invoices as inv
from tillstream.operators import words as wd
from tillstream.schemas import INVOICE_FIELDS, INVOICE_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=12))
money = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
qty = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
item = st.one_of(st.none(), st.tuples(text, text, money, qty, money))
address = st.one_of(st.none(), st.tuples(text, text, text, text, text))
invoice = st.tuples(
    text, st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)), text, text, text, text, text,
    money, qty, text, money, money, money, text, address, st.one_of(st.none(), st.lists(item, max_size=4)),
)


@SETTINGS
@given(st.lists(invoice, min_size=1, max_size=20))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, INVOICE_SCHEMA)
    encoded = df.select(encode_json_bytes(F.struct(*INVOICE_FIELDS)).alias("v"))
    back = encoded.select(parse_json(F.col("v").cast("string"), INVOICE_SCHEMA).alias("i")).select("i.*")
    assert rows_of(back) == rows_of(df)


@SETTINGS
@given(st.lists(invoice, min_size=1, max_size=20))
def test_flattened_rows_equal_sum_of_array_sizes(spark, rows):
    df = spark.createDataFrame(rows, INVOICE_SCHEMA)
    expected = sum(len(r[15]) for r in rows if r[15])
    assert inv.flatten_invoices(df).count() == expected
    assert inv.line_positions(df).count() == expected


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \tC.é")), max_size=15), min_size=1, max_size=20))
def test_token_counts_sum_to_token_total(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    counts = {r.word: r["count"] for r in wd.token_counts(df).collect()}
    assert sum(counts.values()) == sum(len(v.split(" ")) for v in values)
    assert counts == {w: sum(v.split(" ").count(w) for v in values) for w in counts}


keyed_text = st.text(alphabet=st.sampled_from(list("ab:: \r\tQé")), max_size=12)


@SETTINGS
@given(st.lists(keyed_text, min_size=1, max_size=25))
def test_keyed_lines_round_trip(spark, values):
    from tillstream.operators.lines import keyed_messages

    df = spark.createDataFrame(list(enumerate(values)), "line_id long, line string")
    for r in keyed_messages(df).collect():
        if ":" in r.line:
            assert r.key is not None and r.key + ":" + r.value == r.line and ":" not in r.key
        else:
            assert r.key is None and r.value == r.line


pair_text = st.text(alphabet=st.sampled_from(list("ab -09 ")), max_size=10)


@SETTINGS
@given(st.lists(pair_text, min_size=1, max_size=25))
def test_pairs_and_rejects_partition_every_line(spark, values):
    from tillstream.operators.lines import pair_rejects, parse_pairs

    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    ok = {r.line_id: (r.name, r.number) for r in parse_pairs(df).collect()}
    bad = {r.line_id for r in pair_rejects(df).collect()}
    assert set(ok) | bad == set(range(len(values))) and not set(ok) & bad
    for i, v in enumerate(values):
        tokens = v.split(" ")
        if i in ok:
            assert ok[i] == (tokens[0], int(tokens[1]))
