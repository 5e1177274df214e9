"""Expected-result SQL (DuckDB dialect) stating what batch queries return.

Each constant is a plain SQL statement over the input tables registered as
views under their own names.  The test suite runs them in DuckDB and
compares the multiset of rows with the Spark query of the same name.
"""

ROW_NUMBER_BY_SCORE = """
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY score DESC NULLS LAST, item_id ASC NULLS LAST) AS row_num
FROM user_behavior
"""

TOP_K_PER_GROUP = """
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY score DESC NULLS LAST, item_id ASC NULLS LAST) AS rank
FROM user_behavior
QUALIFY rank <= 3
"""

TOP3_ITEM_LISTS = """
SELECT user_id, string_agg(CAST(item_id AS VARCHAR), ',' ORDER BY rn) AS last_3_views
FROM (SELECT user_id, item_id,
             row_number() OVER (PARTITION BY user_id
                                ORDER BY score DESC NULLS LAST, item_id ASC NULLS LAST) AS rn
      FROM user_behavior)
WHERE rn <= 3
GROUP BY user_id
"""

PROJECT = "SELECT order_number, buyer, order_time FROM buyer_orders"

COMPUTED_COLUMN = "SELECT *, CAST(item_id AS VARCHAR) AS item_text FROM user_behavior"

FILTER_COMPARE = "SELECT * FROM user_behavior WHERE score <= 10 AND user_id = 1000042"

FILTER_NOT_NULL = "SELECT * FROM user_behavior WHERE item_id IS NOT NULL"

CTE_SUBQUERY = """
WITH word_counts AS (SELECT word, count(*) AS count FROM words WHERE word IS NOT NULL GROUP BY word)
SELECT word, count FROM (SELECT * FROM word_counts) WHERE count >= 2
"""

ADD_WIDENED = "SELECT a, b, CAST(a AS BIGINT) + CAST(b AS BIGINT) AS c FROM number_pairs"

CAST_STRING = "SELECT a, CAST(a AS VARCHAR) AS s FROM number_pairs"

PRINT_LINES = """
SELECT '+I(' || coalesce(CAST(id AS VARCHAR), 'null') || ',' || coalesce(data, 'null') || ')' AS line
FROM random_rows
"""

WORD_COUNT = "SELECT word, count(*) AS count FROM words GROUP BY word"

TOP_WORDS = """
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM words WHERE word IS NOT NULL GROUP BY word)
ORDER BY count DESC, word
LIMIT 10
"""

LIST_AGG_VALUES = "SELECT key, string_agg(value, ',' ORDER BY line_no) AS values FROM codebook GROUP BY key"

CODEBOOK_RESOLVE = """
SELECT key, value, line_no FROM codebook
QUALIFY row_number() OVER (PARTITION BY key ORDER BY line_no DESC) = 1
"""

CODEBOOK_CONFLICTS = """
SELECT key, count(*) AS n_lines,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values
FROM codebook GROUP BY key
HAVING n_values >= 2
"""

LOOKUP_DEFAULT = """
WITH dictionary AS (
    SELECT key, value FROM codebook
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY line_no DESC) = 1
)
SELECT v.a, CASE WHEN d.key IS NOT NULL THEN d.value ELSE 'unknown' END AS decoded
FROM coded_values v LEFT JOIN dictionary d ON v.a = d.key
"""

DECODED_VALUE_COUNTS = f"""
SELECT decoded, count(*) AS count FROM ({LOOKUP_DEFAULT}) GROUP BY decoded
"""

INSERT_BY_POSITION = "SELECT a AS label, count(*) AS total FROM coded_values GROUP BY a"

TABLE_LIKE = "SELECT order_number, price, buyer, order_time FROM buyer_orders"

CSV_SINK = "SELECT id, data FROM random_rows"

ADD_IN_SQL = "SELECT CAST(a AS BIGINT) + CAST(b AS BIGINT) AS c FROM number_pairs"

APPROX_TOP_WORDS = """
SELECT word, count(*) AS est_count FROM words WHERE word IS NOT NULL GROUP BY word
HAVING count(*) >= 0.01 * (SELECT count(word) FROM words)
"""

TOPIC_OFFSET_GAPS = """
    SELECT topic, partition, "offset" + 1 AS first_missing, next - 1 AS last_missing, next - "offset" - 1 AS missing
    FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS next
          FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_messages))
    WHERE next > "offset" + 1
"""

ORDERS_PER_HOUR = """
    SELECT date_trunc('hour', order_time) AS hour, count(*) AS orders, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
    FROM (SELECT DISTINCT order_number, order_time, price FROM buyer_orders)
    WHERE order_time IS NOT NULL GROUP BY 1
"""
