"""Topic option mapping and message encoding details."""

from __future__ import annotations

import json
from decimal import Decimal

from rillet.sources import topics


def test_kafka_options_follow_the_topic_spec():
    spec = topics.TopicSpec(topic="source_topic", servers="localhost:9092", group_id="test_group")
    assert spec.kafka_read_options() == {"kafka.bootstrap.servers": "localhost:9092", "subscribe": "source_topic",
                                         "startingOffsets": "earliest", "kafka.group.id": "test_group"}
    sink = topics.TopicSpec(topic="sink_topic", servers="localhost:9092")
    assert sink.kafka_write_options() == {"kafka.bootstrap.servers": "localhost:9092", "topic": "sink_topic"}


def test_encode_json_keeps_nulls_decimals_and_nesting(spark):
    df = spark.createDataFrame(
        [(1, Decimal("10000000000000.00"), ("Zoë", None), None),
         (2, None, None, None)],
        "order_number BIGINT, price DECIMAL(32,2), buyer STRUCT<first_name: STRING, last_name: STRING>, "
        "order_time TIMESTAMP_NTZ")
    values = [json.loads(r.v, parse_float=Decimal) for r in
              df.select(topics.encode_json("order_number", "price", "buyer", "order_time").alias("v")).collect()]
    assert values[0] == {"order_number": 1, "price": Decimal("10000000000000.00"),
                         "buyer": {"first_name": "Zoë", "last_name": None}, "order_time": None}
    assert values[1] == {"order_number": 2, "price": None, "buyer": None, "order_time": None}
