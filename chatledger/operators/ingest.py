"""Parse raw feed payloads and route each record to the message table, the
order table, both or neither.

The feed carries no type tag: the keys present decide where a record goes.

* Message route: ``orderId`` and ``customerId`` present and non-null.
* Order route: ``orderId`` present and non-null and ``cityCode`` not exactly
  ``'N/A'`` after its absent-key default (an explicit null city passes).

Absent keys take the defaults of :data:`chatledger.schema.MESSAGE_DEFAULTS`;
an explicit JSON null stays null. A route whose present, non-null value fails
its type conversion yields no row and a reject with a reason instead.

Everything is built-in column expressions: no Python runs per row, and the
payload is parsed exactly once per row (an ``explode`` of a one-element array
stops the optimizer from copying the parse into pushed-down filters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.functions import payload as P
from chatledger.schema import (
    ABSENT_TEXT,
    FEED_SCHEMA,
    MESSAGE_COLUMNS,
    MESSAGE_DEFAULTS,
    ORDER_DEFAULTS,
    ROUTED_COLUMNS,
)

ID_KEYS = ["courierId", "fromId", "toId", "orderId", "customerId"]
TEXT_KEYS = ["senderAppType", "orderStage"]

# Parse status of a payload.
OBJECT = "object"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

# Reject reasons.
MESSAGE_TYPE_ERROR = "message_type_error"
ORDER_TYPE_ERROR = "order_type_error"

# Routes.
MESSAGE_ROUTE = "message"
ORDER_ROUTE = "order"


def parse(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``_m`` (the payload as ``map<string,string>``) and ``_status``.

    ``_status`` is ``object`` for a JSON object (white space around it and
    one trailing comma allowed), ``not_object`` for other valid JSON and
    ``malformed`` for everything else, including a leading byte-order mark.
    """
    # The framed text is computed once in a (code-generated) projection; the
    # explode of a one-element array keeps the parse from being copied into
    # later filters.
    framed = feed.select("*", P.object_text(F.col(payload_col)).alias("_text"))
    status = (
        F.when(F.col("_m").isNotNull(), F.lit(OBJECT))
        .when(P.is_json_non_object(P.trim_json(F.col(payload_col))), F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )
    return (
        framed.select("*", F.explode(F.array(P.parse_object(F.col("_text")))).alias("_m"))
        .drop("_text")
        .withColumn("_status", status)
    )


def classify(parsed: DataFrame) -> DataFrame:
    """Typed message and order values plus route and type-error flags.

    Input is the output of :func:`parse`. Adds the nine message columns,
    ``cityCode``, ``_to_message``, ``_to_order``, ``_message_error`` and
    ``_order_error``.
    """
    m = F.col("_m")
    text = {k: P.field(m, k, MESSAGE_DEFAULTS[k]) for k in MESSAGE_COLUMNS}
    typed: dict[str, Column] = {}
    errors: list[Column] = []
    for k in MESSAGE_COLUMNS:
        t = text[k]
        if k in ID_KEYS:
            v = P.to_id(t)
        elif k == "chatStartedByMessage":
            v = P.to_flag(t)
        elif k == "messageSentTime":
            v = P.to_time(t)
        else:
            v = t
        typed[k] = v
        if k not in TEXT_KEYS:
            errors.append(P.fails(t, v))
    raw_order = P.field(m, "orderId", ORDER_DEFAULTS["orderId"])
    raw_customer = P.field(m, "customerId", MESSAGE_DEFAULTS["customerId"])
    city = P.field(m, "cityCode", ORDER_DEFAULTS["cityCode"])

    is_obj = F.col("_status") == F.lit(OBJECT)
    message_candidate = is_obj & raw_order.isNotNull() & raw_customer.isNotNull()
    order_candidate = is_obj & raw_order.isNotNull() & ~city.eqNullSafe(F.lit(ABSENT_TEXT))
    any_message_error = F.greatest(*[e.cast("int") for e in errors]) == 1
    order_error = P.fails(raw_order, typed["orderId"])

    added = [
        *[typed[k].alias(k) for k in MESSAGE_COLUMNS],
        city.alias("cityCode"),
        (message_candidate & ~any_message_error).alias("_to_message"),
        (order_candidate & ~order_error).alias("_to_order"),
        (message_candidate & any_message_error).alias("_message_error"),
        (order_candidate & order_error).alias("_order_error"),
    ]
    projected = parsed.select("*", *added)
    names = [c for c in projected.columns if c not in parsed.columns]
    # The conversions are computed once, in a code-generated projection. The
    # explode of a one-element array after it stops the optimizer from
    # copying them into the route filters that follow.
    return projected.select(
        *parsed.columns, F.explode(F.array(F.struct(*[F.col(c) for c in names]))).alias("_c")
    ).select(*parsed.columns, *[F.col(f"_c.{c}").alias(c) for c in names])


def classify_feed(feed: DataFrame, payload_col: str = "payload") -> DataFrame:
    """:func:`parse` then :func:`classify`."""
    return classify(parse(feed, payload_col))


def messages_of(classified: DataFrame) -> DataFrame:
    """Message rows: the nine typed message columns."""
    return classified.where("_to_message").select(*MESSAGE_COLUMNS)


def orders_of(classified: DataFrame) -> DataFrame:
    """Order rows: cityCode and orderId."""
    return classified.where("_to_order").select("cityCode", "orderId")


def routed_of(classified: DataFrame) -> DataFrame:
    """Both routes in one frame with a ``route`` tag; other columns null.

    A record that reaches both tables gives two rows. One pass over the
    input: each row expands into at most two routed rows.
    """
    msg = F.struct(
        F.lit(MESSAGE_ROUTE).alias("route"),
        *[F.col(k).alias(k) for k in MESSAGE_COLUMNS],
        F.lit(None).cast("string").alias("cityCode"),
    )
    order = F.struct(
        F.lit(ORDER_ROUTE).alias("route"),
        *[
            (F.col(k) if k == "orderId" else F.lit(None).cast(t)).alias(k)
            for k, t in _message_types().items()
        ],
        F.col("cityCode").alias("cityCode"),
    )
    routes = F.filter(
        F.array(F.when(F.col("_to_message"), msg), F.when(F.col("_to_order"), order)),
        lambda x: x.isNotNull(),
    )
    return (
        classified.where(F.col("_to_message") | F.col("_to_order"))
        .select(F.explode(routes).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in ROUTED_COLUMNS])
    )


def _message_types() -> dict[str, str]:
    from chatledger.schema import MESSAGE_SCHEMA

    return {f.name: f.dataType.simpleString() for f in MESSAGE_SCHEMA.fields}


def rejected() -> Column:
    """True for classified feed rows that go to quarantine."""
    return (F.col("_status") != OBJECT) | F.col("_message_error") | F.col("_order_error")


def rejects_of(classified: DataFrame) -> DataFrame:
    """One row per feed row and reason, with the feed columns unchanged."""
    reasons = F.filter(
        F.array(
            F.when(F.col("_status") == MALFORMED, F.lit(MALFORMED)),
            F.when(F.col("_status") == NOT_OBJECT, F.lit(NOT_OBJECT)),
            F.when(F.col("_message_error"), F.lit(MESSAGE_TYPE_ERROR)),
            F.when(F.col("_order_error"), F.lit(ORDER_TYPE_ERROR)),
        ),
        lambda x: x.isNotNull(),
    )
    feed_cols = [f.name for f in FEED_SCHEMA.fields if f.name in classified.columns]
    return (
        classified.where(rejected()).select(*feed_cols, F.explode(reasons).alias("reason"))
    )


def outcome(classified: DataFrame) -> Column:
    """What ingest did with a feed row, one label per row."""
    return (
        F.when(F.col("_status") != OBJECT, F.col("_status"))
        .when(F.col("_message_error") | F.col("_order_error"), F.lit("type_error"))
        .when(F.col("_to_message") & F.col("_to_order"), F.lit("both"))
        .when(F.col("_to_message"), F.lit(MESSAGE_ROUTE))
        .when(F.col("_to_order"), F.lit(ORDER_ROUTE))
        .otherwise(F.lit("ignored"))
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Feed rows per ingest outcome; the counts sum to the feed's rows."""
    return (
        classified.select(outcome(classified).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def unknown_keys(classified: DataFrame, time_col: str = "publishTime") -> DataFrame:
    """Top-level keys ingest ignores, with rows and first / last sighting."""
    from chatledger.schema import KNOWN_KEYS

    keys = F.array_distinct(F.map_keys(F.col("_m")))
    unknown = F.array_except(keys, F.array(*[F.lit(k) for k in KNOWN_KEYS]))
    return (
        classified.where(F.col("_status") == OBJECT)
        .select(F.explode(unknown).alias("key_name"), F.col(time_col))
        .groupBy("key_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )
