"""Returned items and links between survey answers, against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, product

from tests.conftest import assert_same_rows
from tillstream.operators.survey import answer_links
from tillstream.plans import feed, survey
from tillstream.schemas import INVOICE_FIELDS
from tillstream.session import read_table


def order(value):
    """A sort key by which nulls come first at every depth."""
    if value is None:
        return (0,)
    return (1, tuple(map(order, value))) if isinstance(value, (tuple, list)) else (1, value)


def plain_returns(rows):
    latest = {}
    for r in rows:
        key = order((r.landed_at, r.landing_file, *(r[f] for f in INVOICE_FIELDS)))
        if r.InvoiceNumber is not None and (r.InvoiceNumber not in latest or key > latest[r.InvoiceNumber][0]):
            latest[r.InvoiceNumber] = key, r
    bought, returned, last, found = Counter(), Counter(), {}, []
    kept = [r for _, r in latest.values() if r.CustomerCardNo is not None and r.CreatedTime is not None]
    for r in sorted(kept, key=lambda r: (r.CreatedTime, r.InvoiceNumber)):
        back = Counter()
        for item in r.InvoiceLineItems or []:
            if item and item.ItemCode is not None and item.ItemQty:
                key = r.CustomerCardNo, item.ItemCode
                if item.ItemQty > 0:
                    bought[key] += item.ItemQty
                    last[key] = r.InvoiceNumber
                else:
                    back[key] -= item.ItemQty
        for key, units in back.items():
            returned[key] += units
            found.append((r.InvoiceNumber, key[1], key[0], units, bought[key], returned[key], last.get(key), returned[key] <= bought[key]))
    return found


def test_returns_equal_plain_python(spark, tables):
    expected = plain_returns(read_table(spark, tables, "invoice_feed").collect())
    assert expected
    assert_same_rows([tuple(r) for r in feed.returned_item_check(spark, tables).collect()], expected)


def plain_links(rows, questions):
    for a, b in combinations(questions, 2):
        both = [(r[a], r[b]) for r in rows if r[a] not in (None, "", "NA") and r[b] not in (None, "", "NA")]
        seen, of_a, of_b, n = Counter(both), Counter(x for x, _ in both), Counter(y for _, y in both), len(both)
        m, chi2, v = min(len(of_a), len(of_b)), None, None
        if m >= 2:
            chi2 = sum((seen[x, y] - of_a[x] * of_b[y] / n) ** 2 / (of_a[x] * of_b[y] / n) for x, y in product(of_a, of_b))
            v = math.sqrt(chi2 / (n * (m - 1)))
        yield a, b, n, chi2, v


def near(got, expected):
    got, expected = sorted(map(tuple, got)), sorted(expected)
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    for g, e in zip(got, expected):
        assert all((x is None) == (y is None) and (x is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)) for x, y in zip(g[3:], e[3:])), (g, e)


def test_answer_links_equal_plain_python(spark, tables):
    got = survey.survey_answer_links(spark, tables).collect()
    assert len(got) == 210
    near(got, plain_links(read_table(spark, tables, "survey_responses").collect(), survey.QUESTIONS))


def test_answer_links_of_few_odd_rows(spark):
    rows = [("x", "1", None), ("x", "1", "NA"), ("y", "2", ""), ("y", "2", "c"), ("NA", "2", "d"), ("x", "1", "c")]
    table = spark.createDataFrame(rows, "p string, q string, pair string")
    near(answer_links(table, ["p", "q", "pair"]).collect(), plain_links(table.collect(), ["p", "q", "pair"]))
    once, twice = (sorted((r.question_a, r.question_b, r.cramers_v or -1) for r in answer_links(t, ["p", "q", "pair"]).collect()) for t in (table, table.union(table)))
    assert once == twice and once[1] == ("p", "q", 1.0)
    assert [r.n for r in answer_links(table.limit(0), ["p", "q"]).collect()] == [0]
