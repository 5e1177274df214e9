"""Batch queries over a folder of input tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs
that write a sink put it in a fresh run folder under
the session's shared checkpoint folder and return the sink read back, so
the returned rows are what a downstream reader would see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json_fields import with_binary_object_fields
from ..functions.payloads import attribute_map, with_payload_fields
from ..functions.scalars import add_widened as widened_sum
from ..functions.scalars import decimal_text, print_line
from ..operators import aggregates as agg
from ..operators import lookup as lk
from ..operators import ranking as rk
from ..sources import files, tables, topics
from ..workspace import run_dir
from .inputs import table

# Payload attributes and how a JSON null renders in the attribute map:
# item_id null becomes the text 'None', tag null stays NULL.
PAYLOAD_KEYS = {"item_id": "None", "tag": None}
TOP_K = 3
HOT_USER = 1000042


# ---------------------------------------------------------------- ranking

def user_order():
    """Score descending with NULLs last, then item_id ascending with NULLs last."""
    return rk.score_order("score", ["item_id"])


def row_number_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user_behavior row with its 1-based rank within its user (score desc, item asc, NULLs last)."""
    ub = table(spark, tables_dir, "user_behavior")
    return rk.rank_within(ub, "user_id", "score", ["item_id"], "row_num")


def top_k_per_group(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each user's k best-scored rows with their rank; ties never add rows."""
    ub = table(spark, tables_dir, "user_behavior")
    return rk.top_k(ub, "user_id", user_order(), k, "rank").select("user_id", "item_id", "score", "rank")


def top3_item_lists(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Each user's k best-scored items as one comma-separated text (Parquet input)."""
    ub = table(spark, tables_dir, "user_behavior")
    return rk.top_k_list(ub, "user_id", "item_id", user_order(), k, "last_3_views")


# ---------------------------------------------------------------- projections and filters

def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_number, buyer (nested struct kept whole) and order_time of every order."""
    return table(spark, tables_dir, "buyer_orders").select("order_number", "buyer", "order_time")


def computed_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All user_behavior columns plus item_text, the decimal text of item_id."""
    ub = table(spark, tables_dir, "user_behavior")
    return ub.withColumn("item_text", decimal_text("item_id"))


def filter_compare(spark: SparkSession, tables_dir: str, max_score: int = 10,
                   user_id: int = HOT_USER) -> DataFrame:
    """Rows of one user with score <= max_score (NULL in either column fails)."""
    ub = table(spark, tables_dir, "user_behavior")
    return ub.where((F.col("score") <= F.lit(max_score)) & (F.col("user_id") == F.lit(user_id)))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose item_id is not NULL."""
    return table(spark, tables_dir, "user_behavior").where(F.col("item_id").isNotNull())


def cte_subquery(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """Words occurring at least ``min_count`` times, via a named subquery."""
    query = """
        WITH word_counts AS (
            SELECT word, count(1) AS count FROM {words} WHERE word IS NOT NULL GROUP BY word
        )
        SELECT word, count FROM (SELECT * FROM word_counts) WHERE count >= {min_count}
    """
    return spark.sql(query, words=table(spark, tables_dir, "words"), min_count=min_count)


# ---------------------------------------------------------------- scalars

def add_widened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a, b and their exact 64-bit sum c (NULL when either side is NULL)."""
    pairs = table(spark, tables_dir, "number_pairs")
    return pairs.select("a", "b", widened_sum("a", "b").alias("c"))


def cast_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """a and its decimal text s."""
    return table(spark, tables_dir, "number_pairs").select("a", decimal_text("a").alias("s"))


def print_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each random_rows row rendered as a '+I(id,data)' print line."""
    rows = table(spark, tables_dir, "random_rows")
    return rows.select(print_line("id", "data").alias("line"))


# ---------------------------------------------------------------- counts

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact word value; NULL words form one group."""
    return agg.count_by(table(spark, tables_dir, "words"), "word", "count")


def top_words(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n most frequent non-NULL words, ranked by count then word."""
    return agg.top_counts(table(spark, tables_dir, "words"), "word", n, "count", "rank")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct non-NULL words (HyperLogLog++)."""
    return agg.approx_distinct(table(spark, tables_dir, "words"), "word", "distinct_words")


def approx_top_words(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Words in at least ``support`` of the lines, with sketch-estimated counts."""
    return agg.frequent_items(table(spark, tables_dir, "words"), "word", support, "est_count")


def approx_distinct_items_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL items per user (one HLL sketch per user)."""
    ub = table(spark, tables_dir, "user_behavior")
    return agg.approx_distinct_by(ub, "user_id", "item_id", "est_items")


# ---------------------------------------------------------------- dictionary

def codebook_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The codebook resolved to one row per key (latest line wins)."""
    return lk.resolve_latest(table(spark, tables_dir, "codebook"), "key", "value", "line_no")


def list_agg_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's non-NULL values joined by ',' in line order."""
    return agg.list_agg(table(spark, tables_dir, "codebook"), "key", "value", "line_no", "values")


def codebook_resolve(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Resolve the dictionary (latest line per key wins) into a table bucketed by key.

    Bucketing by key lets later joins and aggregations on the key read the
    table without another shuffle.
    """
    name = _table_name("codebook_resolved")
    path = f"{run_dir(spark, 'codebook_resolve')}/{name}"
    (codebook_dictionary(spark, tables_dir).write.bucketBy(buckets, "key").sortBy("key")
        .option("path", path).saveAsTable(name))
    return spark.table(name).select("key", "value", "line_no")


def codebook_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose lines disagree on the value, with line and value counts."""
    return lk.value_conflicts(table(spark, tables_dir, "codebook"), "key", "value")


def lookup_default(spark: SparkSession, tables_dir: str, default: str = "unknown") -> DataFrame:
    """Every coded value with its dictionary value, or ``default`` when no key matches."""
    values = table(spark, tables_dir, "coded_values")
    return lk.lookup_default(values, "a", codebook_dictionary(spark, tables_dir), default)


def decoded_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows per decoded value, the default included."""
    return agg.count_by(lookup_default(spark, tables_dir).select("decoded"), "decoded", "count")


# ---------------------------------------------------------------- JSON payloads

def payloads_with_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """payloads with ``_f``: JSON validation and the item_id / tag fields."""
    rows = table(spark, tables_dir, "payloads")
    return with_payload_fields(rows, "contentstr", PAYLOAD_KEYS, "_f")


def valid_payloads(df: DataFrame) -> DataFrame:
    """Rows whose payload is a JSON object."""
    return df.where(F.col("_f.reason").isNull())


def quarantined_payloads(df: DataFrame) -> DataFrame:
    """Rows whose payload is not a JSON object, with the reason."""
    return df.where(F.col("_f.reason").isNotNull()).select("id", "contentstr", F.col("_f.reason").alias("reason"))


def json_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid payload's item_id / tag attribute map (present keys only)."""
    valid = valid_payloads(payloads_with_fields(spark, tables_dir))
    return valid.select("id", attribute_map(F.col("_f"), PAYLOAD_KEYS).alias("content"))


def map_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up item_id, tag and a key no payload map holds in json_attrs' content map.

    A missing key gives NULL, as does a key present with a NULL value.
    """
    content = F.col("content")
    return json_attrs(spark, tables_dir).select(
        "id",
        F.try_element_at(content, F.lit("item_id")).alias("item_id"),
        F.try_element_at(content, F.lit("tag")).alias("tag"),
        F.try_element_at(content, F.lit("absent")).alias("absent"))


def attr_filter(df: DataFrame, required: str, key: str, value: str) -> DataFrame:
    """Rows whose payload has ``required`` and a JSON string ``value`` under ``key``."""
    f = F.col("_f")
    return valid_payloads(df).where(
        f[f"{required}_present"] & f[f"{key}_string"] & (f[f"{key}_text"] == F.lit(value)))


def json_attr_filter(spark: SparkSession, tables_dir: str, value: str = "b") -> DataFrame:
    """Ids of payloads with an item_id key and the JSON string ``value`` as tag."""
    return attr_filter(payloads_with_fields(spark, tables_dir), "item_id", "tag", value).select("id")


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write payloads that are not JSON objects, with a reason, to their own table."""
    out = f"{run_dir(spark, 'payload_quarantine')}/quarantine"
    quarantined_payloads(payloads_with_fields(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def payload_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid payloads per tag attribute (NULL for a missing or null tag)."""
    valid = valid_payloads(payloads_with_fields(spark, tables_dir))
    return agg.count_by(valid.select(F.col("_f.tag_text").alias("tag")), "tag", "count")


# ---------------------------------------------------------------- topic records

SOURCE_TOPIC = "source_topic"
MESSAGE_KEYS = ["a", "b"]


def decode_messages(records: DataFrame) -> DataFrame:
    """Attach ``_f``: JSON-object validation of ``value`` plus fields a and b."""
    return with_binary_object_fields(records, "value", MESSAGE_KEYS, "_f")


def decoded_columns() -> list:
    """a (string or JSON text) and b (32-bit integer literal) from ``_f``."""
    return [F.col("_f.a_text").alias("a"), F.col("_f.b_int").alias("b")]


def source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source topic's records."""
    return table(spark, tables_dir, "topic_messages").where(F.col("topic") == F.lit(SOURCE_TOPIC))


def topic_offset_gaps(spark: SparkSession, tables_dir: str, block: int = 1_000_000) -> DataFrame:
    """Every run of offsets missing inside a topic partition, as an audit for lost records.

    Offsets are compared in blocks, so that one partition is spread over many
    tasks; the gaps between blocks follow from each block's ends.
    """
    found = table(spark, tables_dir, "topic_messages").select("topic", "partition", "offset").distinct()
    found = found.withColumn("block", F.expr(f"offset div {block}"))
    inside = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    across = Window.partitionBy("topic", "partition").orderBy("block")
    steps = found.select("topic", "partition", "offset", F.lead("offset").over(inside).alias("next"))
    ends = found.groupBy("topic", "partition", "block").agg(F.min("offset").alias("low"), F.max("offset").alias("offset"))
    steps = steps.unionByName(ends.select("topic", "partition", "offset", F.lead("low").over(across).alias("next")))
    return steps.where(F.col("next") > F.col("offset") + 1).select(
        "topic", "partition", (F.col("offset") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("offset") - 1).alias("missing"))


def topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable source_topic records as (partition, offset, a, b)."""
    decoded = decode_messages(source_records(spark, tables_dir))
    return decoded.where(F.col("_f.reason").isNull()).select("partition", "offset", *decoded_columns())


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Records with a non-NULL value that is not a decodable JSON object."""
    return decoded.where(F.col("_f.reason").isNotNull() & (F.col("_f.reason") != F.lit("null"))).select(
        "partition", "offset", F.col("_f.reason").alias("reason"), "value")


def topic_dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write undecodable source_topic records with a reason to a dead-letter table."""
    out = f"{run_dir(spark, 'topic_dead_letter')}/dead_letters"
    dead_letters(decode_messages(source_records(spark, tables_dir))).write.parquet(out)
    return spark.read.parquet(out)


def topic_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each order as one JSON message and append it to a topic folder."""
    orders = table(spark, tables_dir, "buyer_orders")
    messages = orders.select(topics.encode_json("order_number", "price", "buyer", "order_time").alias("value"))
    spec = topics.TopicSpec(topic="orders_json", folder=f"{run_dir(spark, 'topic_encode')}/topic")
    topics.publish(messages, spec)
    return topics.read_published(spark, spec).select("value")


# ---------------------------------------------------------------- sinks and tables

def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write random_rows as headerless CSV and read the folder back with the same schema."""
    out = f"{run_dir(spark, 'csv_sink')}/csv"
    files.write_csv(table(spark, tables_dir, "random_rows"), out)
    return files.read_csv(spark, "id INT, data STRING", out)


def _table_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a table with buyer_orders' columns only, then copy every row into it."""
    source = table(spark, tables_dir, "buyer_orders")
    name = _table_name("buyer_orders_copy")
    path = f"{run_dir(spark, 'table_like')}/{name}"
    tables.create_like(spark, name, source, "parquet", path)
    tables.insert_by_position(source, name)
    return spark.table(name)


def insert_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per value and insert the unnamed result into a (label, total) sink."""
    name = _table_name("value_totals")
    path = f"{run_dir(spark, 'insert_by_position')}/{name}"
    tables.declare_table(spark, name, "label STRING, total BIGINT", "parquet", path)
    counts = table(spark, tables_dir, "coded_values").groupBy("a").agg(F.count(F.lit(1)))
    tables.insert_by_position(counts, name)
    return spark.table(name)
