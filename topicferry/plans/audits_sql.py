"""DuckDB reference queries that compute the exact results for ``audits``."""

from topicferry.plans import common_sql as sql

_RELAY_TOPICS_CTE = f"""
inputs AS (
    SELECT DISTINCT partition_no, msg_offset, msg_time,
        hex(encode({sql.prefixed(sql.decode_utf8("msg_value"))})) AS value_hex
    FROM archived_messages WHERE topic = 'transactions'
), outputs AS (
    SELECT DISTINCT partition_no, msg_offset, msg_time, hex(msg_value) AS value_hex
    FROM published_messages WHERE topic = 'fraud'
)"""

DELIVERY_RECONCILIATION = f"""
WITH {_RELAY_TOPICS_CTE}
SELECT msg_time, value_hex, coalesce(ins, 0) AS sent, coalesce(outs, 0) AS delivered,
    CASE WHEN sent = 0 THEN 'unexpected' WHEN delivered < sent THEN 'lost' ELSE 'duplicated' END
        AS status
FROM (SELECT msg_time, value_hex, count(*) AS ins FROM inputs GROUP BY ALL)
FULL JOIN (SELECT msg_time, value_hex, count(*) AS outs FROM outputs GROUP BY ALL)
    USING (msg_time, value_hex)
WHERE ins IS DISTINCT FROM outs
"""

RESEND_LOST_MESSAGES = f"""
WITH {_RELAY_TOPICS_CTE}
SELECT partition_no, msg_offset, msg_time, 'fraud' AS out_topic, decode(unhex(value_hex)) AS value
FROM inputs
LEFT JOIN (SELECT msg_time, value_hex, count(*) AS delivered FROM outputs GROUP BY ALL)
    USING (msg_time, value_hex)
QUALIFY coalesce(delivered, 0) < row_number() OVER (
    PARTITION BY msg_time, value_hex ORDER BY partition_no, msg_offset)
"""

DELIVERY_ORDER_CHECK = f"""
WITH {_RELAY_TOPICS_CTE},
matches AS (
    SELECT i.partition_no AS in_partition, o.partition_no AS out_partition,
        i.msg_offset < lag(i.msg_offset) OVER (
            PARTITION BY i.partition_no, o.partition_no ORDER BY o.msg_offset) AS steps_back
    FROM (FROM inputs QUALIFY count(*) OVER (PARTITION BY msg_time, value_hex) = 1) i
    JOIN (FROM outputs QUALIFY count(*) OVER (PARTITION BY msg_time, value_hex) = 1) o
        USING (msg_time, value_hex)
)
SELECT in_partition, out_partition, count(*) AS matched,
    count(*) FILTER (steps_back) AS out_of_order
FROM matches GROUP BY ALL
"""

# The exact counts that ``replay_share_estimate`` approximates.
DISTINCT_MESSAGES_PER_DAY = """
SELECT topic, msg_time::DATE AS msg_day, count(*) AS rows_read,
    count(DISTINCT (msg_time, msg_value)) AS messages
FROM published_messages GROUP BY ALL
"""
