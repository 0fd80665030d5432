"""Independent reference SQL for the report jobs, in the DuckDB dialect.

Each constant states what one job returns as plain SQL over three views
named ``feed_lines``, ``chat_messages`` and ``order_cities``. They are written
the straightforward way (join every message to every order record, rank,
then group), not the way the Spark jobs are planned, so comparing the two
checks the plan as well as the arithmetic. The tests run them with DuckDB
on small tables.
"""

# Message roles: two independent case-sensitive substring tests.
ROLES_CTE = """
roles AS (
  SELECT *,
         coalesce(contains(senderAppType, 'Courier'), false) AS is_courier,
         coalesce(contains(senderAppType, 'Customer'), false) AS is_customer
  FROM chat_messages
)"""

# The conversation summary: join orders to messages, rank for the latest
# stage, group by order and city.
SUMMARY_CTE = (
    "WITH"
    + ROLES_CTE
    + """,
latest AS (
  SELECT orderId, orderStage AS last_stage
  FROM (SELECT orderId, orderStage,
               row_number() OVER (PARTITION BY orderId
                                  ORDER BY messageSentTime DESC NULLS LAST,
                                           orderStage DESC NULLS LAST) AS rn
        FROM chat_messages) ranked
  WHERE rn = 1
),
joined AS (
  SELECT o.orderId, o.cityCode, r.* EXCLUDE (orderId), l.last_stage
  FROM order_cities o
  JOIN roles r ON o.orderId = r.orderId
  LEFT JOIN latest l ON l.orderId = o.orderId
),
grouped AS (
  SELECT orderId, cityCode, last_stage,
         min(CASE WHEN is_courier THEN messageSentTime END) AS fcm,
         min(CASE WHEN is_customer THEN messageSentTime END) AS fum,
         count(CASE WHEN is_courier THEN 1 END) AS nc,
         count(CASE WHEN is_customer THEN 1 END) AS nu,
         min(CASE WHEN (is_courier OR is_customer) AND chatStartedByMessage
                  THEN senderAppType END) AS opener,
         min(messageSentTime) AS started,
         max(messageSentTime) AS last_t
  FROM joined
  GROUP BY orderId, cityCode, last_stage
),
summary AS (
  SELECT orderId AS order_id,
         cityCode AS city_code,
         fcm AS first_courier_message,
         fum AS first_customer_message,
         nc AS num_messages_courier,
         nu AS num_messages_customer,
         CASE WHEN contains(opener, 'Customer') THEN 'Customer'
              WHEN opener IS NOT NULL THEN 'Courier'
              ELSE 'Unknown' END AS first_message_by,
         started AS conversation_started_at,
         abs(epoch_us(fcm) - epoch_us(fum)) // 1000000 AS first_responsetime_delay_seconds,
         last_t AS last_message_time,
         last_stage AS last_message_order_stage
  FROM grouped
)
"""
)

CONVERSATION_SUMMARY_SQL = SUMMARY_CTE + "SELECT * FROM summary"

CITY_DAILY_CONVERSATIONS_SQL = (
    SUMMARY_CTE
    + """
SELECT city_code,
       CAST(timezone('UTC', conversation_started_at) AS DATE) AS start_date,
       count(*) AS conversations,
       sum(num_messages_courier + num_messages_customer) AS messages,
       count(first_responsetime_delay_seconds) AS answered
FROM summary GROUP BY 1, 2
"""
)

RESPONSE_DELAY_BY_CITY_SQL = (
    SUMMARY_CTE
    + """
SELECT city_code,
       count(*) AS answered,
       avg(first_responsetime_delay_seconds) AS avg_delay_seconds,
       min(first_responsetime_delay_seconds) AS min_delay_seconds,
       max(first_responsetime_delay_seconds) AS max_delay_seconds
FROM summary WHERE first_responsetime_delay_seconds IS NOT NULL GROUP BY 1
"""
)

UNANSWERED_CONVERSATIONS_SQL = (
    SUMMARY_CTE
    + """
SELECT order_id, city_code,
       CASE WHEN num_messages_courier > 0 THEN 'Courier' ELSE 'Customer' END AS written_by,
       greatest(num_messages_courier, num_messages_customer) AS messages,
       last_message_time
FROM summary
WHERE (num_messages_courier = 0 AND num_messages_customer > 0)
   OR (num_messages_customer = 0 AND num_messages_courier > 0)
"""
)

OPENER_SHARE_BY_CITY_SQL = (
    SUMMARY_CTE
    + """
SELECT city_code,
       count(*) AS conversations,
       count(*) FILTER (WHERE first_message_by = 'Courier') AS courier_opened,
       count(*) FILTER (WHERE first_message_by = 'Customer') AS customer_opened,
       count(*) FILTER (WHERE first_message_by = 'Unknown') AS unknown_opened
FROM summary GROUP BY 1
"""
)

LAST_STAGE_DISTRIBUTION_SQL = (
    SUMMARY_CTE
    + """
SELECT city_code, last_message_order_stage, count(*) AS conversations
FROM summary GROUP BY 1, 2
"""
)

SLOW_FIRST_RESPONSE_SQL = (
    SUMMARY_CTE
    + """
SELECT order_id, city_code, first_message_by, conversation_started_at,
       first_responsetime_delay_seconds
FROM summary WHERE first_responsetime_delay_seconds > 300
"""
)

CONVERSATION_DURATION_BY_CITY_SQL = (
    SUMMARY_CTE
    + """,
d AS (
  SELECT city_code,
         CAST(trunc((epoch_us(last_message_time) - epoch_us(conversation_started_at)) / 1000000.0) AS BIGINT) AS dur
  FROM summary WHERE conversation_started_at IS NOT NULL
)
SELECT city_code, count(*) AS conversations, avg(dur) AS avg_duration_seconds,
       max(dur) AS max_duration_seconds
FROM d GROUP BY 1
"""
)

# Summary over messages sent at or before the default cutoff.
SUMMARY_AS_OF_SQL = CONVERSATION_SUMMARY_SQL.replace(
    "FROM chat_messages\n)",
    "FROM chat_messages\n  WHERE messageSentTime <= TIMESTAMPTZ '2024-05-15 00:00:00+00'\n)",
).replace(
    "        FROM chat_messages) ranked",
    "        FROM chat_messages\n        WHERE messageSentTime <= TIMESTAMPTZ '2024-05-15 00:00:00+00') ranked",
)

TOP_BUSY_COURIERS_SQL = (
    "WITH"
    + ROLES_CTE
    + """,
cities AS (SELECT DISTINCT orderId, cityCode FROM order_cities),
counts AS (
  SELECT c.cityCode AS city_code, r.courierId, count(*) AS messages
  FROM roles r JOIN cities c ON r.orderId = c.orderId
  WHERE r.is_courier AND r.courierId IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city_code ORDER BY messages DESC, courierId ASC) AS courier_rank
  FROM counts
)
SELECT city_code, CAST(courier_rank AS INTEGER) AS courier_rank, courierId, messages
FROM ranked WHERE courier_rank <= 10
"""
)

COURIER_WORKLOAD_SQL = (
    "WITH"
    + ROLES_CTE
    + """
SELECT courierId,
       count(DISTINCT orderId) AS orders,
       count(*) FILTER (WHERE is_courier) AS courier_messages,
       count(*) FILTER (WHERE is_customer) AS customer_messages,
       min(messageSentTime) AS first_message_time,
       max(messageSentTime) AS last_message_time
FROM roles WHERE courierId IS NOT NULL GROUP BY 1
"""
)

CUSTOMER_ACTIVITY_SQL = (
    "WITH"
    + ROLES_CTE
    + """
SELECT customerId,
       count(DISTINCT orderId) AS orders,
       count(*) FILTER (WHERE is_customer) AS customer_messages,
       count(DISTINCT CASE WHEN chatStartedByMessage AND is_customer THEN orderId END) AS opened,
       max(messageSentTime) AS last_message_time
FROM roles GROUP BY 1
"""
)

HOURLY_MESSAGE_VOLUME_SQL = (
    "WITH"
    + ROLES_CTE
    + """,
sided AS (
  SELECT hour(timezone('UTC', messageSentTime)) AS hour_of_day, 'Courier' AS side FROM roles
  WHERE messageSentTime IS NOT NULL AND is_courier
  UNION ALL
  SELECT hour(timezone('UTC', messageSentTime)), 'Customer' FROM roles
  WHERE messageSentTime IS NOT NULL AND is_customer
  UNION ALL
  SELECT hour(timezone('UTC', messageSentTime)), 'Unknown' FROM roles
  WHERE messageSentTime IS NOT NULL AND NOT is_courier AND NOT is_customer
)
SELECT CAST(hour_of_day AS INTEGER) AS hour_of_day, side, count(*) AS messages FROM sided GROUP BY 1, 2
"""
)

CONVERSATION_LENGTH_HISTOGRAM_SQL = """
SELECT message_count, count(*) AS orders
FROM (SELECT orderId, count(*) AS message_count FROM chat_messages GROUP BY 1) t
GROUP BY 1
"""

STAGE_FUNNEL_BY_CITY_SQL = """
WITH cities AS (SELECT DISTINCT orderId, cityCode FROM order_cities),
reached AS (SELECT DISTINCT orderId, orderStage FROM chat_messages WHERE orderStage IS NOT NULL)
SELECT c.cityCode AS city_code, r.orderStage, count(*) AS orders
FROM reached r JOIN cities c ON r.orderId = c.orderId
GROUP BY 1, 2
"""

COURIER_CUSTOMER_PAIRS_SQL = """
SELECT courierId, customerId,
       count(DISTINCT orderId) AS orders,
       count(*) AS messages,
       min(messageSentTime) AS first_message_time,
       max(messageSentTime) AS last_message_time
FROM chat_messages WHERE courierId IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_MESSAGES_SQL = """
SELECT orderId, count(*) AS messages,
       min(messageSentTime) AS first_message_time,
       max(messageSentTime) AS last_message_time
FROM chat_messages m
WHERE NOT EXISTS (SELECT 1 FROM order_cities o WHERE o.orderId = m.orderId)
GROUP BY 1
"""

SILENT_ORDERS_SQL = """
SELECT orderId, count(*) AS order_records,
       count(DISTINCT coalesce(cityCode, chr(0) || 'null')) AS cities
FROM order_cities o
WHERE NOT EXISTS (SELECT 1 FROM chat_messages m WHERE m.orderId = o.orderId)
GROUP BY 1
"""

ORDER_CITY_CONFLICTS_SQL = """
WITH pairs AS (SELECT orderId, cityCode, count(*) AS n FROM order_cities GROUP BY 1, 2)
SELECT orderId,
       list(cityCode ORDER BY cityCode ASC NULLS FIRST) AS city_codes,
       sum(n) AS order_records
FROM pairs GROUP BY 1 HAVING count(*) >= 2
"""

MESSAGE_QUALITY_PROFILE_SQL = """
WITH t AS (SELECT * FROM chat_messages)
SELECT 'senderAppType' AS column_name, count(*) AS row_count, count(*) - count(senderAppType) AS null_count,
       count(*) FILTER (WHERE senderAppType = 'N/A') AS default_count, count(DISTINCT senderAppType) AS distinct_count FROM t
UNION ALL SELECT 'courierId', count(*), count(*) - count(courierId), NULL, count(DISTINCT courierId) FROM t
UNION ALL SELECT 'fromId', count(*), count(*) - count(fromId), NULL, count(DISTINCT fromId) FROM t
UNION ALL SELECT 'toId', count(*), count(*) - count(toId), NULL, count(DISTINCT toId) FROM t
UNION ALL SELECT 'chatStartedByMessage', count(*), count(*) - count(chatStartedByMessage), NULL, count(DISTINCT chatStartedByMessage) FROM t
UNION ALL SELECT 'orderId', count(*), count(*) - count(orderId), NULL, count(DISTINCT orderId) FROM t
UNION ALL SELECT 'orderStage', count(*), count(*) - count(orderStage),
       count(*) FILTER (WHERE orderStage = 'N/A'), count(DISTINCT orderStage) FROM t
UNION ALL SELECT 'customerId', count(*), count(*) - count(customerId), NULL, count(DISTINCT customerId) FROM t
UNION ALL SELECT 'messageSentTime', count(*), count(*) - count(messageSentTime), NULL, count(DISTINCT messageSentTime) FROM t
"""

OPENER_FLAG_MISMATCH_SQL = (
    "WITH"
    + ROLES_CTE
    + """,
per_order AS (
  SELECT orderId,
         min(CASE WHEN (is_courier OR is_customer) AND chatStartedByMessage THEN senderAppType END) AS opener,
         min(CASE WHEN is_courier THEN messageSentTime END) AS fc,
         min(CASE WHEN is_customer THEN messageSentTime END) AS fu
  FROM roles GROUP BY 1
),
labelled AS (
  SELECT orderId,
         CASE WHEN contains(opener, 'Customer') THEN 'Customer'
              WHEN opener IS NOT NULL THEN 'Courier' ELSE 'Unknown' END AS flag_opener,
         CASE WHEN fc IS NULL AND fu IS NULL THEN 'Unknown'
              WHEN fu IS NULL THEN 'Courier'
              WHEN fc IS NULL THEN 'Customer'
              WHEN fc < fu THEN 'Courier'
              WHEN fu < fc THEN 'Customer'
              ELSE 'Tie' END AS time_opener
  FROM per_order
)
SELECT * FROM labelled WHERE flag_opener <> time_opener
"""
)

LATEST_MESSAGE_PER_ORDER_SQL = """
SELECT orderId, messageSentTime, orderStage
FROM (SELECT orderId, messageSentTime, orderStage,
             row_number() OVER (PARTITION BY orderId
                                ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST) AS rn
      FROM chat_messages) t
WHERE rn = 1
"""

MESSAGES_WITH_CITY_SQL = """
SELECT m.*, o.cityCode FROM chat_messages m JOIN order_cities o ON m.orderId = o.orderId
"""

MESSAGE_RECENCY_RANK_SQL = """
SELECT *, CAST(row_number() OVER (
         PARTITION BY orderId
         ORDER BY messageSentTime DESC NULLS LAST, orderStage DESC NULLS LAST,
                  senderAppType DESC NULLS LAST, courierId DESC NULLS LAST, fromId DESC NULLS LAST,
                  toId DESC NULLS LAST, chatStartedByMessage DESC NULLS LAST,
                  customerId DESC NULLS LAST) AS INTEGER) AS recency_rank
FROM chat_messages
"""

STAGE_TRANSITIONS_SQL = """
WITH s AS (
  SELECT orderStage AS to_stage,
         lag(orderStage) OVER (PARTITION BY orderId ORDER BY messageSentTime, orderStage) AS from_stage
  FROM chat_messages WHERE messageSentTime IS NOT NULL AND orderStage IS NOT NULL
)
SELECT from_stage, to_stage, count(*) AS transitions
FROM s WHERE from_stage IS NOT NULL AND from_stage <> to_stage GROUP BY 1, 2
"""

REPLY_LATENCY_BY_COURIER_SQL = (
    "WITH"
    + ROLES_CTE
    + """,
seq AS (
  SELECT courierId, messageSentTime,
         is_courier AND NOT is_customer AS courier_only,
         lag(is_customer AND NOT is_courier) OVER w AS prev_customer_only,
         lag(messageSentTime) OVER w AS prev_time
  FROM roles WHERE messageSentTime IS NOT NULL
  WINDOW w AS (PARTITION BY orderId ORDER BY messageSentTime, senderAppType NULLS FIRST, orderStage NULLS FIRST,
                                courierId DESC NULLS LAST)
),
replies AS (
  SELECT courierId,
         CAST(trunc((epoch_us(messageSentTime) - epoch_us(prev_time)) / 1000000.0) AS BIGINT) AS latency
  FROM seq WHERE courier_only AND courierId IS NOT NULL AND prev_customer_only
)
SELECT courierId, count(*) AS replies, avg(latency) AS avg_reply_seconds, max(latency) AS max_reply_seconds
FROM replies GROUP BY 1
"""
)

CHAT_BURSTS_SQL = """
WITH s AS (
  SELECT orderId, messageSentTime,
         lag(messageSentTime) OVER (PARTITION BY orderId ORDER BY messageSentTime) AS prev_time
  FROM chat_messages WHERE messageSentTime IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN prev_time IS NULL
                   OR epoch_us(messageSentTime) - epoch_us(prev_time) > 1800 * 1000000
                 THEN 1 ELSE 0 END AS new_burst
  FROM s
),
numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY orderId ORDER BY messageSentTime
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM flagged
)
SELECT orderId, min(messageSentTime) AS burst_start, max(messageSentTime) AS burst_end, count(*) AS messages
FROM numbered GROUP BY orderId, burst
"""

DEDUP_CHAT_MESSAGES_SQL = "SELECT DISTINCT * FROM chat_messages"

CONVERSATION_TIMELINES_SQL = """
SELECT orderId,
       list({'messageSentTime': messageSentTime, 'senderAppType': senderAppType, 'orderStage': orderStage}
            ORDER BY messageSentTime ASC NULLS LAST, senderAppType ASC NULLS FIRST, orderStage ASC NULLS FIRST)
         AS messages,
       count(*) AS message_count
FROM chat_messages GROUP BY 1
"""
