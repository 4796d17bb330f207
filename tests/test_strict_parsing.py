"""Texts that nearly parse: records, pairs, ages, words and cards.  All inputs are made up for these tests."""

from __future__ import annotations

import json

import pytest

from tillstream.functions.records import pair_parts
from tillstream.operators import log
from tillstream.operators import survey as sv
from tillstream.operators import words as wd
from tillstream.schemas import ENVELOPE_SCHEMA

GOOD = json.dumps({"InvoiceNumber": "1", "TotalAmount": 2.5, "DeliveryAddress": {"City": "X"}, "InvoiceLineItems": [{"ItemCode": "A"}]})


def records(spark, values):
    rows = [(None, v.encode(), log.INVOICE_TOPIC, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_reasons(spark):
    cases = {
        GOOD: None,
        f" {GOOD}\r\n": None,
        GOOD + "]": "malformed_json",
        GOOD + "] junk": "malformed_json",
        GOOD + "}": "malformed_json",
        GOOD + " x": "malformed_json",
        GOOD + ',"w":{}': "malformed_json",
        GOOD + GOOD: "malformed_json",
        f"[{GOOD}]": "malformed_json",
        "{'InvoiceNumber':'1'}": "malformed_json",
        '{"InvoiceNumber":"a\tb"}': "malformed_json",
        '{"InvoiceNumber":"1","TotalAmount":"NaN"}': "bad_type",
        '{"InvoiceNumber":"1","NumberOfItems":"many"}': "bad_type",
        "{}": "no_invoice_number",
    }
    got = log.validate_invoice_records(records(spark, cases)).orderBy("offset").collect()
    assert {t: r.reason for t, r in zip(cases, got)} == cases


def test_a_record_cut_anywhere_has_no_invoice(spark):
    cut = records(spark, [GOOD[:n] for n in range(1, len(GOOD))])
    assert log.with_invoice(cut).where("invoice IS NOT NULL").isEmpty()
    assert {r.value for r in log.loyalty_notifications(cut).collect()} == {"{}"}


def test_pair_numbers_end_with_the_line(spark):
    lines = spark.createDataFrame([("Lina 23\r",), ("Lina 23\n",), ("Lina 23",)], "value string")
    assert [r[0] for r in lines.select(pair_parts("value")["number"]).collect()] == [None, None, 23]


def test_ages_are_decimal_numbers(spark):
    ages = ["30d", "30f", "0x1p3", "-Infinity", "NaN", " 30 ", "3e1", "40.0", "-1", "."]
    rows = spark.createDataFrame([(a,) for a in ages], "Age string")
    assert [r.Age for r in sv.under_age(rows).collect()] == [" 30 ", "3e1", "-1"]


def test_a_composed_sign_separates_words(spark):
    lines = spark.createDataFrame([("a≠b café",), ("a≠b café",)], "value string")
    assert {r.word: r["count"] for r in wd.folded_word_counts(lines).collect()} == {"a": 2, "b": 2, "café": 2}


def test_a_low_report_share_returns_every_word(spark):
    words = [f"w{i}" for i in range(3000)]
    lines = spark.createDataFrame([(" ".join(words),)], "value string")
    assert wd.frequent_words(lines, report_share=0.0002, buckets=1).count() == len(words)
    with pytest.raises(ValueError):
        wd.frequent_words(lines, report_share=1e-6)
