"""Repair of quarantined invoices, against a plain-Python repair of the same JSON."""

from __future__ import annotations

import json
import re

from tests.conftest import rows_of
from tillstream.operators import log
from tillstream.operators.repair import JSON_NUMBER
from tillstream.plans import topic
from tillstream.schemas import ENVELOPE_SCHEMA, INVOICE_FIELDS, INVOICE_SCHEMA
from tillstream.session import read_table

WHOLE = ("integer", "long")


def repaired(value, kind):
    """``kind`` is a schema as JSON."""
    if isinstance(kind, str):
        text = value.strip() if isinstance(value, str) else ""
        if kind in ("double", *WHOLE) and re.match(JSON_NUMBER, text):
            number = json.loads(text)
            return int(number) if kind in WHOLE and number == int(number) else number
        return value
    if kind["type"] == "array":
        return [repaired(v, kind["elementType"]) for v in value] if isinstance(value, list) else value
    if not isinstance(value, dict):
        return value
    out = {}
    for field in kind["fields"]:
        alike = [k for k in value if k.lower() == field["name"].lower()]
        name = field["name"] if field["name"] in value else alike[0] if len(alike) == 1 else None
        if name is not None:
            out[field["name"]] = repaired(value[name], field["type"])
    return out


def test_repairs_equal_plain_python(spark, tables):
    rejected = [r for r in topic.invoice_quarantine(spark, tables).collect() if r.reason in ("bad_type", "no_invoice_number")]
    rows = [(None, json.dumps(repaired(json.loads(r.payload), INVOICE_SCHEMA.jsonValue())).encode(), log.INVOICE_TOPIC, r.partition, r.offset, None, 0) for r in rejected]
    clean = log.quarantine_split(spark.createDataFrame(rows, ENVELOPE_SCHEMA))[0].select("partition", "offset", *INVOICE_FIELDS)
    assert 0 < clean.count() < len(rows)
    assert rows_of(topic.invoice_quarantine_repair(spark, tables)) == rows_of(clean)


def test_only_names_and_numbers_are_repaired(spark, scratch):
    # Made-up records: misspelt names and texts for numbers at every depth, and faults that must stay.
    values = [
        '{"invoicenumber": "1", "NumberOfItems": " 2 ", "InvoiceLineItems": [null, {"ITEMQTY": "3.0", "ItemPrice": "1e1"}]}',
        '{"InvoiceNumber": "2", "CreatedTime": "9007199254740993", "DeliveryAddress": {"city": "Xa"}, "CGST": "0.1"}',
        '{"invoicenumber": "3", "INVOICENUMBER": "3"}',
        '{"InvoiceNumber": null, "invoicenumber": "4"}',
        '{"InvoiceNumber": "5", "NumberOfItems": "many"}',
        '{"InvoiceNumber": "6", "NumberOfItems": "2.5"}',
        '{"InvoiceNumber": "7", "CGST": "+1"}',
        '{"InvoiceNumber": "8", "DeliveryAddress": "{}"}',
        "{}",
    ]
    records = spark.createDataFrame([(None, v.encode(), log.INVOICE_TOPIC, 0, i, None, 0) for i, v in enumerate(values, 1)], ENVELOPE_SCHEMA)
    topic.quarantine_invoices(records, f"{scratch}/invoices")
    for _ in range(2):
        found = {r.offset: r for r in topic.repair_quarantine(spark, f"{scratch}/invoices").collect()}
        assert sorted(found) == [1, 2] and topic.clean_invoices(spark, f"{scratch}/invoices").count() == 2
        assert sorted(r.offset for r in topic.quarantined_records(spark, f"{scratch}/invoices").collect()) == list(range(3, 10))
    item = found[1].InvoiceLineItems[1]
    assert (found[1].InvoiceNumber, found[1].NumberOfItems, item.ItemQty, item.ItemPrice) == ("1", 2, 3, 10.0)
    assert (found[2].CreatedTime, found[2].CGST) == (9007199254740993, 0.1)
    assert found[2].DeliveryAddress.City == "Xa"
