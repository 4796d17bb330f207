"""Every job that has reference SQL returns the same rows as that SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_matches_sql
from tillstream.plans import feed, groups, lines, patterns, streams, survey, topic

CASES = [
    (feed.invoice_current_upsert, feed.INVOICE_CURRENT_SQL),
    (feed.line_item_upsert, feed.CURRENT_LINE_ITEMS_SQL),
    (feed.invoice_total_check, feed.INVOICE_TOTAL_CHECK_SQL),
    (feed.late_invoice_arrivals, feed.LATE_INVOICE_ARRIVALS_SQL),
    (feed.landing_file_audit, feed.LANDING_FILE_AUDIT_SQL),
    (feed.item_line_count, feed.ITEM_LINE_COUNT_SQL),
    (feed.store_item_count, feed.STORE_ITEM_COUNT_SQL),
    (feed.store_payment_count, feed.STORE_PAYMENT_COUNT_SQL),
    (feed.delivery_city_count, feed.DELIVERY_CITY_COUNT_SQL),
    (feed.card_invoice_count, feed.CARD_INVOICE_COUNT_SQL),
    (feed.cashier_invoice_count, feed.CASHIER_INVOICE_COUNT_SQL),
    (feed.invoice_store_count, feed.INVOICE_STORE_COUNT_SQL),
    (feed.invoice_delivery_fields, feed.INVOICE_DELIVERY_FIELDS_SQL),
    (feed.invoice_line_positions, feed.INVOICE_LINE_POSITIONS_SQL),
    (feed.flat_line_items, feed.FLAT_LINE_ITEMS_SQL),
    (patterns.invoice_number_gaps, patterns.INVOICE_NUMBER_GAPS_SQL),
    (patterns.card_store_hops, patterns.CARD_STORE_HOPS_SQL),
    (patterns.item_pair_affinity, patterns.ITEM_PAIR_AFFINITY_SQL),
    (topic.topic_retry_duplicates, topic.TOPIC_RETRY_DUPLICATES_SQL),
    (topic.topic_partition_bounds, topic.TOPIC_PARTITION_BOUNDS_SQL),
    (topic.topic_record_count, topic.TOPIC_RECORD_COUNT_SQL),
    (topic.teller_branch_count, topic.TELLER_BRANCH_COUNT_SQL),
    (topic.keyed_console_consume, topic.KEYED_CONSOLE_CONSUME_SQL),
    (groups.consumer_group_describe, groups.CONSUMER_GROUP_DESCRIBE_SQL),
    (groups.group_reset_earliest, groups.GROUP_RESET_EARLIEST_SQL),
    (groups.group_reset_shift, groups.GROUP_RESET_SHIFT_SQL),
    (groups.group_consume_rounds, groups.GROUP_CONSUME_ROUNDS_SQL),
    (groups.group_lag_summary, groups.GROUP_LAG_SUMMARY_SQL),
    (groups.group_positions_current, groups.GROUP_POSITIONS_CURRENT_SQL),
    (groups.expired_group_positions, groups.EXPIRED_GROUP_POSITIONS_SQL),
    (survey.survey_bad_age_rows, survey.SURVEY_BAD_AGE_ROWS_SQL),
    (survey.survey_duplicate_submissions, survey.SURVEY_DUPLICATE_SUBMISSIONS_SQL),
    (survey.survey_under_age, survey.SURVEY_UNDER_AGE_SQL),
    (survey.survey_core_columns, survey.SURVEY_CORE_COLUMNS_SQL),
    (lines.token_word_count, lines.TOKEN_WORD_COUNT_SQL),
    (streams.streaming_word_count, lines.TOKEN_WORD_COUNT_SQL),
    (lines.line_token_split, lines.LINE_TOKEN_SPLIT_SQL),
    (lines.keyed_console_produce, lines.KEYED_CONSOLE_PRODUCE_SQL),
    (lines.keyed_line_rejects, lines.KEYED_LINE_REJECTS_SQL),
    (lines.pair_lines, lines.PAIR_LINES_SQL),
    (lines.pair_line_rejects, lines.PAIR_LINE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_matches_sql(job(spark, sf001), sql, duck)
