"""Named batch jobs over a data folder holding the three chat tables.

Each job takes ``(spark, folder)`` where ``folder`` contains
``feed_lines.parquet``, ``chat_messages.parquet`` and ``order_cities.parquet``,
and returns a lazy DataFrame. Jobs that write put their files in a fresh run
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.operators import conversation, feedops, graph, ingest, load, models, reports, sketches, summary
from chatledger.session import balanced, prepare, shared_root
from chatledger.sources.tables import read_feed, read_messages, read_orders


def _feed_classified(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.classify_feed(balanced(read_feed(spark, folder)))


# --- conversation summaries -------------------------------------------------


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of each order's conversation over the landed tables."""
    prepare(spark)
    return summary.summarize(read_messages(spark, folder), read_orders(spark, folder))


def feed_conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and route the raw feed, then summarize the routed rows."""
    prepare(spark)
    return summary.summarize_routed(ingest.routed_of(_feed_classified(spark, folder)))


def combined_conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary over landed history plus the rows routed from the feed."""
    prepare(spark)
    landed = summary.tag_landed(read_messages(spark, folder), read_orders(spark, folder))
    routed = ingest.routed_of(_feed_classified(spark, folder))
    return summary.summarize_routed(landed.unionByName(routed))


# --- feed routing -----------------------------------------------------------


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows routed from the feed."""
    prepare(spark)
    return ingest.messages_of(_feed_classified(spark, folder))


def route_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows routed from the feed."""
    prepare(spark)
    return ingest.orders_of(_feed_classified(spark, folder))


def routed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Both routes of the feed, tagged by ``route``."""
    prepare(spark)
    return ingest.routed_of(_feed_classified(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that ingest quarantines, one row per reason."""
    prepare(spark)
    return ingest.rejects_of(_feed_classified(spark, folder))


def ingest_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows per ingest outcome."""
    prepare(spark)
    return ingest.outcome_counts(_feed_classified(spark, folder))


def unknown_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys that ingest ignores."""
    prepare(spark)
    return ingest.unknown_keys(_feed_classified(spark, folder))


# --- reports over the summary -------------------------------------------------


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return summary.summarize(read_messages(spark, folder), read_orders(spark, folder))


def city_daily_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations started, messages and answered conversations per city and day."""
    return reports.city_daily_conversations(_summary(spark, folder))


def response_delay_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """First-response delay statistics per city."""
    return reports.response_delay_by_city(_summary(spark, folder))


def response_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delay percentiles per city."""
    return reports.response_delay_quantiles(_summary(spark, folder))


def unanswered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations where only one side has written."""
    return reports.unanswered_conversations(_summary(spark, folder))


def opener_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Who opened conversations, per city."""
    return reports.opener_share_by_city(_summary(spark, folder))


def last_stage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations per city and stage at the last message."""
    return reports.last_stage_distribution(_summary(spark, folder))


def slow_first_response(spark: SparkSession, folder: str, threshold_seconds: int = 300) -> DataFrame:
    """Conversations whose first reply took longer than the threshold."""
    return reports.slow_first_response(_summary(spark, folder), threshold_seconds)


def conversation_duration_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation duration statistics per city."""
    return reports.conversation_duration_by_city(_summary(spark, folder))


def peak_open_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The most conversations open at once per city and day, and when."""
    return load.peak_open_conversations(_summary(spark, folder))


def summary_as_of(spark: SparkSession, folder: str, cutoff: str = "2024-05-15T00:00:00Z") -> DataFrame:
    """The summary using only messages sent at or before ``cutoff``."""
    prepare(spark)
    messages = read_messages(spark, folder).where(
        F.col("messageSentTime") <= F.lit(cutoff).cast("timestamp")
    )
    return summary.summarize(messages, read_orders(spark, folder))


# --- reports over messages ------------------------------------------------------


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_messages(spark, folder)


def top_busy_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, the ten couriers who sent the most messages."""
    return reports.top_busy_couriers(_messages(spark, folder), read_orders(spark, folder))


def courier_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier: orders and messages by side."""
    return reports.courier_workload(_messages(spark, folder))


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, messages and chats opened."""
    return reports.customer_activity(_messages(spark, folder))


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per UTC hour and side."""
    return reports.hourly_message_volume(_messages(spark, folder))


def conversation_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per conversation length."""
    return reports.conversation_length_histogram(_messages(spark, folder))


def stage_funnel_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Orders reaching each stage, per city."""
    return reports.stage_funnel_by_city(_messages(spark, folder), read_orders(spark, folder))


def courier_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How often each courier-customer pair chatted."""
    return reports.courier_customer_pairs(_messages(spark, folder))


def orphan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with messages but no order record."""
    return reports.orphan_messages(_messages(spark, folder), read_orders(spark, folder))


def silent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with an order record but no message."""
    return reports.silent_orders(_messages(spark, folder), read_orders(spark, folder))


def order_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders recorded with more than one city."""
    prepare(spark)
    return reports.order_city_conflicts(read_orders(spark, folder))


def message_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, defaults and distinct values per message column."""
    return reports.message_quality_profile(_messages(spark, folder))


def opener_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose opener flag disagrees with the first writer by time."""
    return reports.opener_flag_mismatch(_messages(spark, folder))


def latest_message_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Time and stage of each order's latest message."""
    return reports.latest_message_per_order(_messages(spark, folder))


def messages_with_city(spark: SparkSession, folder: str) -> DataFrame:
    """Messages joined to their order records."""
    return reports.messages_with_city(_messages(spark, folder), read_orders(spark, folder))


# --- ordered walks over each order's messages -------------------------------------


def message_recency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's messages numbered newest first."""
    return conversation.message_recency_rank(_messages(spark, folder))


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage changes between consecutive messages."""
    return conversation.stage_transitions(_messages(spark, folder))


def reply_latency_by_courier(spark: SparkSession, folder: str) -> DataFrame:
    """Courier reply latency after customer messages."""
    return conversation.reply_latency_by_courier(_messages(spark, folder))


def chat_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of chat activity separated by 30 minutes of silence."""
    return conversation.chat_bursts(_messages(spark, folder))


def unanswered_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Customer waits without a courier reply within ten minutes."""
    return conversation.unanswered_waits(_messages(spark, folder))


def courier_reply_sla_by_city(spark: SparkSession, folder: str, minutes: float = 5) -> DataFrame:
    """Share of customer messages answered within ``minutes``, per city and day."""
    return conversation.courier_reply_sla_by_city(_messages(spark, folder), read_orders(spark, folder), minutes)


def stage_dwell_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each stage, per city."""
    return conversation.stage_dwell_by_city(_messages(spark, folder), read_orders(spark, folder))


def conversation_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's conversation as one ordered list."""
    return conversation.conversation_timelines(_messages(spark, folder))


# --- raw feed deliveries ------------------------------------------------------------


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One feed row per broker message id."""
    prepare(spark)
    return feedops.dedup_redeliveries(read_feed(spark, folder))


def republished_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published under two or more broker ids."""
    prepare(spark)
    return feedops.republished_payloads(read_feed(spark, folder))


def order_record_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """When order records arrive relative to their messages."""
    prepare(spark)
    return feedops.order_record_arrival(_feed_classified(spark, folder))


def feed_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late messages reach the broker, by bucket."""
    prepare(spark)
    return feedops.feed_arrival_lateness(_feed_classified(spark, folder))


def message_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Five-minute message counts by side over the routed feed messages."""
    prepare(spark)
    return reports.message_windows(ingest.messages_of(_feed_classified(spark, folder)))


def publish_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and distinct publishes per minute."""
    prepare(spark)
    return reports.publish_rate(read_feed(spark, folder))


def feed_unanswered_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Unanswered customer waits over the routed feed messages."""
    prepare(spark)
    return conversation.unanswered_waits(ingest.messages_of(_feed_classified(spark, folder)))


def feed_chat_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat bursts over the routed feed messages."""
    prepare(spark)
    return conversation.chat_bursts(ingest.messages_of(_feed_classified(spark, folder)))


# --- sketches, samples and graphs ---------------------------------------------------


def heavy_hitter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with at least one percent of all messages."""
    return sketches.heavy_hitter_orders(_messages(spark, folder))


def approx_daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct writing customers per city and day."""
    return sketches.approx_daily_active_customers(_messages(spark, folder), read_orders(spark, folder))


def sample_conversations(spark: SparkSession, folder: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of whole conversations."""
    return sketches.sample_conversations(_messages(spark, folder), rate, seed)


def person_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of who messaged whom."""
    shared_root(spark)
    return graph.person_graph_components(_messages(spark, folder))


def stage_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Damped stationary weight of each stage in the transition graph."""
    shared_root(spark)
    return graph.stage_flow_rank(conversation.stage_transitions(_messages(spark, folder)))


# --- models ---------------------------------------------------------------------------


def first_response_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out conversations with predicted first-response delay."""
    return models.first_response_delay_model(_messages(spark, folder), read_orders(spark, folder))


def conversation_outcome_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out conversations with the predicted chance of a bad outcome."""
    return models.conversation_outcome_classifier(_messages(spark, folder), read_orders(spark, folder))


def courier_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Couriers with their behaviour cluster."""
    return models.courier_behavior_clusters(_messages(spark, folder))


def customer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Customer waits without a courier reply within ten minutes, over landed messages."""
    return conversation.unanswered_waits(_messages(spark, folder))


def conversation_timeline_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's conversation as ordered pages of at most 10,000 messages."""
    return conversation.conversation_timeline_pages(_messages(spark, folder))
