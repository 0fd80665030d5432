"""Each report job equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from chatledger.operators import reference_sql as R
from chatledger.plans import batch
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("conversation_summary", batch.conversation_summary, R.CONVERSATION_SUMMARY_SQL),
    ("city_daily_conversations", batch.city_daily_conversations, R.CITY_DAILY_CONVERSATIONS_SQL),
    ("response_delay_by_city", batch.response_delay_by_city, R.RESPONSE_DELAY_BY_CITY_SQL),
    ("unanswered_conversations", batch.unanswered_conversations, R.UNANSWERED_CONVERSATIONS_SQL),
    ("opener_share_by_city", batch.opener_share_by_city, R.OPENER_SHARE_BY_CITY_SQL),
    ("last_stage_distribution", batch.last_stage_distribution, R.LAST_STAGE_DISTRIBUTION_SQL),
    ("slow_first_response", batch.slow_first_response, R.SLOW_FIRST_RESPONSE_SQL),
    ("conversation_duration_by_city", batch.conversation_duration_by_city, R.CONVERSATION_DURATION_BY_CITY_SQL),
    ("summary_as_of", batch.summary_as_of, R.SUMMARY_AS_OF_SQL),
    ("top_busy_couriers", batch.top_busy_couriers, R.TOP_BUSY_COURIERS_SQL),
    ("courier_workload", batch.courier_workload, R.COURIER_WORKLOAD_SQL),
    ("customer_activity", batch.customer_activity, R.CUSTOMER_ACTIVITY_SQL),
    ("hourly_message_volume", batch.hourly_message_volume, R.HOURLY_MESSAGE_VOLUME_SQL),
    ("conversation_length_histogram", batch.conversation_length_histogram, R.CONVERSATION_LENGTH_HISTOGRAM_SQL),
    ("stage_funnel_by_city", batch.stage_funnel_by_city, R.STAGE_FUNNEL_BY_CITY_SQL),
    ("courier_customer_pairs", batch.courier_customer_pairs, R.COURIER_CUSTOMER_PAIRS_SQL),
    ("orphan_messages", batch.orphan_messages, R.ORPHAN_MESSAGES_SQL),
    ("silent_orders", batch.silent_orders, R.SILENT_ORDERS_SQL),
    ("order_city_conflicts", batch.order_city_conflicts, R.ORDER_CITY_CONFLICTS_SQL),
    ("message_quality_profile", batch.message_quality_profile, R.MESSAGE_QUALITY_PROFILE_SQL),
    ("opener_flag_mismatch", batch.opener_flag_mismatch, R.OPENER_FLAG_MISMATCH_SQL),
    ("latest_message_per_order", batch.latest_message_per_order, R.LATEST_MESSAGE_PER_ORDER_SQL),
    ("messages_with_city", batch.messages_with_city, R.MESSAGES_WITH_CITY_SQL),
    ("message_recency_rank", batch.message_recency_rank, R.MESSAGE_RECENCY_RANK_SQL),
    ("stage_transitions", batch.stage_transitions, R.STAGE_TRANSITIONS_SQL),
    ("reply_latency_by_courier", batch.reply_latency_by_courier, R.REPLY_LATENCY_BY_COURIER_SQL),
    ("chat_bursts", batch.chat_bursts, R.CHAT_BURSTS_SQL),
    ("conversation_timelines", batch.conversation_timelines, R.CONVERSATION_TIMELINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, odd_dir, name, job, sql):
    actual = spark_rows(job(spark, odd_dir))
    expected = duck_rows(odd_dir, sql)
    assert_same_rows(actual, expected, name)


def test_summary_matches_on_clean_scale(spark, small_dir):
    actual = spark_rows(batch.conversation_summary(spark, small_dir))
    assert_same_rows(actual, duck_rows(small_dir, R.CONVERSATION_SUMMARY_SQL), "conversation_summary")
