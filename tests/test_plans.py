"""Physical-plan properties that matter at scale: pushdown, pruning, single parses, no needless shuffles."""

from __future__ import annotations

import contextlib
import io

from tillstream.operators import log, offsets
from tillstream.plans import feed, lines, topic
from tillstream.session import broadcast_if_small, read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree_of(plan: str) -> list[str]:
    """The operator tree of a formatted plan, root first."""
    return plan.split("\n\n")[0].split("\n")


def details_of(plan: str) -> dict[str, str]:
    """Per-operator detail blocks of a formatted plan, by operator heading."""
    blocks = [b.strip() for b in plan.split("\n\n")[1:]]
    return {b.split("\n")[0]: b for b in blocks if b.startswith("(")}


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(feed.delivery_city_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(DeliveryType), EqualTo(DeliveryType,HOME-DELIVERY)]" in plan
    plan = plan_of(topic.topic_console_consume(spark, sf001))
    assert "EqualTo(topic,pos-invoices)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(feed.invoice_store_count(spark, sf001))
    assert "ReadSchema: struct<StoreID:string>" in plan


def test_counts_pre_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(feed.store_item_count(spark, sf001))
    assert "partial_count" in plan
    assert sum("Exchange" in line for line in tree_of(plan)) == 1


def test_flattening_needs_no_shuffle_and_no_python(spark, sf001):
    tree = tree_of(plan_of(feed.flat_line_items(spark, sf001)))
    assert not any("Exchange" in line or "Python" in line for line in tree)


def test_payloads_are_parsed_once(spark, sf001):
    records = log.of_topic(read_table(spark, sf001, "topic_log"), log.INVOICE_TOPIC)
    for df in (log.quarantine_split(records)[1], log.loyalty_notifications_once(records)):
        parsing = [head for head, block in details_of(plan_of(df)).items() if "from_json(" in block]
        assert len(parsing) == 1 and "Generate" in parsing[0], parsing


def test_replay_broadcasts_positions_and_leaves_the_log_in_place(spark, sf001):
    commits, records = read_table(spark, sf001, "offset_commits"), read_table(spark, sf001, "topic_log")
    positions = broadcast_if_small(offsets.resume_positions(commits, records))
    tree = tree_of(plan_of(offsets.delivered_records(positions, records)))
    assert any("BroadcastHashJoin" in line for line in tree)
    assert all("BroadcastExchange" in line for line in tree if "Exchange" in line)


def test_python_folding_runs_after_the_first_aggregation(spark, sf001):
    tree = tree_of(plan_of(lines.word_count_folded(spark, sf001)))
    python_at = next(i for i, line in enumerate(tree) if "ArrowEvalPython" in line)
    assert any("HashAggregate" in line for line in tree[python_at + 1:])


def test_lines_without_marks_stay_out_of_python(spark, sf001):
    for job in (lines.word_count_folded, lines.approx_word_frequency):
        tree = tree_of(plan_of(job(spark, sf001)))
        plain = tree[next(i for i, line in enumerate(tree) if "Union" in line):]
        plain = plain[: next(i for i, line in enumerate(plain) if "Scan" in line) + 1]
        assert len(plain) > 2 and not any("Python" in line for line in plain)


def test_loyalty_messages_need_no_shuffle_and_no_python(spark, sf001):
    records = log.of_topic(read_table(spark, sf001, "topic_log"), log.INVOICE_TOPIC)
    tree = tree_of(plan_of(log.loyalty_notifications(records)))
    assert not any("Exchange" in line or "Python" in line for line in tree)
