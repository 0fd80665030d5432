"""Table schemas and the fixed vocabulary of the chat feed."""

from pyspark.sql import types as T

# Broker deliveries: one row per delivery of a published payload.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("messageId", T.LongType()),
        T.StructField("publishTime", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The landed message table: one row per chat message (not per conversation).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("senderAppType", T.StringType()),
        T.StructField("courierId", T.LongType()),
        T.StructField("fromId", T.LongType()),
        T.StructField("toId", T.LongType()),
        T.StructField("chatStartedByMessage", T.BooleanType()),
        T.StructField("orderId", T.LongType()),
        T.StructField("orderStage", T.StringType()),
        T.StructField("customerId", T.LongType()),
        T.StructField("messageSentTime", T.TimestampType()),
    ]
)

# The landed order table: maps an order to its city; no unique key.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("cityCode", T.StringType()),
        T.StructField("orderId", T.LongType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

# Routed rows of both kinds in one frame, tagged by route.
ROUTED_SCHEMA = T.StructType(
    [T.StructField("route", T.StringType())]
    + list(MESSAGE_SCHEMA.fields)
    + [T.StructField("cityCode", T.StringType())]
)
ROUTED_COLUMNS = [f.name for f in ROUTED_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType())]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("first_courier_message", T.TimestampType()),
        T.StructField("first_customer_message", T.TimestampType()),
        T.StructField("num_messages_courier", T.LongType()),
        T.StructField("num_messages_customer", T.LongType()),
        T.StructField("first_message_by", T.StringType()),
        T.StructField("conversation_started_at", T.TimestampType()),
        T.StructField("first_responsetime_delay_seconds", T.LongType()),
        T.StructField("last_message_time", T.TimestampType()),
        T.StructField("last_message_order_stage", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# Keys of a message record with the text used when the key is absent
# (None: the column is null when absent).
MESSAGE_DEFAULTS = {
    "senderAppType": "N/A",
    "courierId": None,
    "fromId": None,
    "toId": None,
    "chatStartedByMessage": "false",
    "orderId": None,
    "orderStage": "N/A",
    "customerId": None,
    "messageSentTime": None,
}

# Keys of an order record with their absent-key text.
ORDER_DEFAULTS = {"cityCode": "N/A", "orderId": None}

# The sentinel an absent text key turns into.
ABSENT_TEXT = "N/A"

# Every top-level key that ingest reads; anything else is ignored.
KNOWN_KEYS = [
    "senderAppType",
    "courierId",
    "fromId",
    "toId",
    "chatStartedByMessage",
    "orderId",
    "orderStage",
    "customerId",
    "messageSentTime",
    "cityCode",
]

# Sender role markers: a sender is a courier if its app type contains the
# first word and a customer if it contains the second (case-sensitive).
COURIER_MARK = "Courier"
CUSTOMER_MARK = "Customer"
