"""What the feature jobs compute, as DuckDB SQL over the same tables; the tests compare both."""

ITEMS_SCORED_TOGETHER = """
    WITH scored AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
         items AS (SELECT item_id, count(*) AS n FROM scored GROUP BY 1)
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS users, count(*) / any_value(items.n)::DOUBLE AS confidence
    FROM scored a JOIN scored b ON a.user_id = b.user_id AND a.item_id <> b.item_id JOIN items ON items.item_id = a.item_id
    GROUP BY 1, 2 HAVING 100 * count(*) >= (SELECT count(DISTINCT user_id) FROM scored)
"""

RECOMMEND_ITEMS = """
    WITH owned AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
         items AS (SELECT item_id, count(*) AS n FROM owned GROUP BY 1),
         pairs AS (SELECT a.item_id, b.item_id AS offer, count(*) AS n FROM owned a JOIN owned b USING (user_id)
                   WHERE a.item_id <> b.item_id GROUP BY 1, 2
                   HAVING 100 * count(*) >= (SELECT count(DISTINCT user_id) FROM owned)),
         links AS (SELECT p.item_id, offer, 1000000 * p.n // (x.n + y.n - p.n) AS strength
                   FROM pairs p JOIN items x ON x.item_id = p.item_id JOIN items y ON y.item_id = p.offer),
         weights AS (SELECT user_id, offer AS item_id, CAST(sum(strength) AS BIGINT) AS weight
                     FROM owned JOIN links USING (item_id) GROUP BY 1, 2)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, item_id) AS rank, item_id, weight
    FROM weights ANTI JOIN owned USING (user_id, item_id) QUALIFY rank <= 3
"""

BUYER_SPEND_7_DAYS = """
    WITH orders AS (SELECT DISTINCT * FROM buyer_orders),
         timed AS (SELECT *, order_time IS NOT NULL AND buyer.first_name IS NOT NULL AND buyer.last_name IS NOT NULL AS known
                   FROM orders)
    SELECT order_number, CASE WHEN known THEN count(*) OVER w END AS orders_7d,
           CASE WHEN known THEN CAST(sum(price) OVER w AS DECIMAL(38,2)) END AS spend_7d
    FROM timed
    WINDOW w AS (PARTITION BY known, buyer.first_name, buyer.last_name ORDER BY order_time
                 RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)
"""

DEVICE_SESSIONS = """
    WITH records AS (SELECT DISTINCT key, partition, "offset", timestamp FROM topic_messages
                     WHERE topic = 'source_topic' AND key IS NOT NULL),
         starts AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp)
                                       > INTERVAL 30 MINUTES, true)::INT AS starts FROM records),
         numbered AS (SELECT *, sum(starts) OVER (PARTITION BY key ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session
                      FROM starts)
    SELECT key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS records
    FROM numbered GROUP BY key, session
"""
