"""Streaming jobs: restarts on one checkpoint add only new input, stream equals batch."""

from __future__ import annotations

import inspect
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from rillet.plans.inputs import table_stream
from rillet.sources import files, topics
from rillet.streaming import jobs, sinks
from rillet.streaming.seen_offsets import RANGES, joined_ranges, offset_ranges, once_per_record, unseen
from rillet.streaming.topk_state import current_lists
from rillet.workspace import run_dir

from . import brute_force
from .conftest import assert_same_rows, duck, duck_rows, spark_rows


def with_offsets(seen, batch, **options):
    """The seen ranges extended by a batch's offsets."""
    return joined_ranges(seen.unionByName(offset_ranges(batch, **options)), "topic", "partition")


def fresh(spark) -> str:
    return f"{run_dir(spark, 'tests_streams')}/{uuid.uuid4().hex}"


def add_parquet(spark, rows, schema, folder, name):
    """Write one more input file into a watched folder."""
    tmp = f"{folder}_tmp_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(tmp, f), os.path.join(folder, f"{name}.parquet"))


def test_running_counts_resume_without_recounting(spark):
    base = fresh(spark)
    src = f"{base}/input"
    add_parquet(spark, [("x",), ("y",), (None,)], "word STRING", src, "part1")

    def run():
        stream = spark.readStream.schema("word STRING").parquet(src)
        jobs.running_counts(spark, stream, "word", f"{base}/changelog", f"{base}/checkpoint")
        log = sinks.BatchFolder(f"{base}/changelog").read(spark, "word STRING, count BIGINT")
        return {r["word"]: r["count"] for r in sinks.latest_by_key(log, ["word"], ["count"]).collect()}

    assert run() == {"x": 1, "y": 1, None: 1}
    add_parquet(spark, [("x",), ("",), (None,)], "word STRING", src, "part2")
    assert run() == {"x": 2, "y": 1, None: 2, "": 1}
    assert run() == {"x": 2, "y": 1, None: 2, "": 1}


def test_top_k_lists_resume(spark):
    base = fresh(spark)
    src = f"{base}/input"
    schema = "user_id BIGINT, item_id BIGINT, score BIGINT"
    large = 2**53 + 1  # not exact as a double
    add_parquet(spark, [(1, 71, 1), (1, 15, 3), (2, large, 4), (2, None, 3), (6, None, 9)], schema, src, "part1")
    best = sinks.CurrentTable(f"{base}/best", "user_id BIGINT, score BIGINT, item_id BIGINT")

    def run():
        stream = spark.readStream.schema(schema).parquet(src)
        jobs.running_top_k(stream, "user_id", "score", "item_id", 3, best, f"{base}/checkpoint")
        lists = current_lists(spark, best, "user_id", "score", "item_id", 3, "items").collect()
        assert len(lists) == len({r.user_id for r in lists})
        return {r.user_id: r["items"] for r in lists}

    assert run() == {1: "15,71", 2: str(large), 6: None}
    add_parquet(spark, [(1, 33, 7), (1, 8, 8), (1, 90, 9), (6, 7, 8), (6, 7, 7), (6, 8, 6)], schema, src, "part2")
    assert run() == {1: "90,8,33", 2: str(large), 6: "7,7"}
    assert run() == {1: "90,8,33", 2: str(large), 6: "7,7"}


def test_seen_offsets_stay_ranges(spark):
    seen = spark.createDataFrame([("t", 0, 0, 4), ("t", 0, 9, 9)], RANGES)
    batch = spark.createDataFrame([("t", 0, n) for n in (3, 5, 5, 6, 8, 12)] + [("t", 1, 0)],
                                  "topic STRING, partition INT, offset BIGINT")
    assert sorted(tuple(r)[1:] for r in unseen(batch, seen).collect()) == [(0, 5), (0, 6), (0, 8), (0, 12), (1, 0)]
    assert sorted(tuple(r)[1:] for r in with_offsets(seen, batch).collect()) == [(0, 0, 6), (0, 8, 9), (0, 12, 12), (1, 0, 0)]


def test_each_record_is_read_once_and_passed_on_once(spark, tmp_path):
    """Over batches of made-up records with copies in and across batches, and a NULL value."""
    read = spark.sparkContext.accumulator(0)

    def counted(offset):
        read.add(1)
        return offset

    def batch(*offsets):
        rows = spark.createDataFrame([("t", 0, n, None if n == 3 else f"v{n}") for n in offsets],
                                     "topic STRING, partition INT, offset BIGINT, value STRING")
        return rows.withColumn("offset", F.udf(counted, "long").asNondeterministic()("offset"))

    out = sinks.BatchFolder(f"{tmp_path}/out")
    handle = once_per_record(sinks.fan_out([(out, lambda b: b.select("offset", "value"))]), f"{tmp_path}/seen")
    for batch_id, offsets in enumerate([(1, 2, 2, 3), (2, 3, 4), (1, 2), (9, 4)]):
        handle(batch(*offsets), batch_id)
    handle(batch(9, 4), 3)  # the last batch again, as after a stop
    assert read.value == 4 + 3 + 2 + 2 + 2
    found = out.read(spark, "offset BIGINT, value STRING").select("offset", "value").collect()
    assert sorted(map(tuple, found)) == [(1, "v1"), (2, "v2"), (3, None), (4, "v4"), (9, "v9")]
    seen = sinks.CurrentTable(f"{tmp_path}/seen", RANGES).read(spark).select("first", "last").collect()
    assert sorted(map(tuple, seen)) == [(1, 4), (9, 9)]


def test_seen_offsets_join_across_blocks(spark):
    seen = spark.createDataFrame([("t", 0, 3, 11), ("t", 0, 30, 30)], RANGES)
    batch = spark.createDataFrame([("t", 0, n) for n in [*range(12, 29), 31, 40, 41]], "topic STRING, partition INT, offset BIGINT")
    found = with_offsets(seen, batch, block=5).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(0, 3, 28), (0, 30, 31), (0, 40, 41)]


def test_backlog_is_taken_in_several_batches(spark):
    base = fresh(spark)
    spec = topics.TopicSpec(topic="source_topic", folder=f"{base}/in")
    for n in range(4):
        add_parquet(spark, [record(0, 2 * n + k, b"v%d" % n) for k in (0, 1)], topics.RECORD_SCHEMA, spec.folder, f"{n}.parquet")
    batches = []
    stream = topics.read_topic(spark, spec, max_bytes_per_trigger=1)
    stream.writeStream.foreachBatch(lambda batch, _: batches.append(sorted(r.offset for r in batch.collect()))).option(
        "checkpointLocation", f"{base}/cp").trigger(availableNow=True).start().awaitTermination()
    assert sorted(batches) == [[0, 1], [2, 3], [4, 5], [6, 7]]
    for read in (topics.read_topic, table_stream):
        assert inspect.signature(read).parameters["max_bytes_per_trigger"].default <= 4 << 30


def test_tables_stored_as_folders_are_read_whole(spark):
    from rillet.plans import batch, streams

    base = fresh(spark)
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name in ("words", "user_behavior", "number_pairs", "topic_messages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    assert spark_rows(streams.stream_word_count(spark, base)) == spark_rows(batch.word_count(spark, source))
    assert spark_rows(streams.stream_top3_lists(spark, base)) == spark_rows(batch.top3_item_lists(spark, source))
    assert streams.pair_sum_stream_job(spark, base).count() == spark.read.parquet(f"{source}/number_pairs.parquet").count()
    assert streams.topic_ingest_table(spark, base).count() == streams.topic_ingest_table(spark, source).count() > 0


def test_rows_to_csv_resume_keeps_each_row_once(spark):
    base = fresh(spark)
    src = f"{base}/input"
    schema = "id INT, data STRING"
    first = [(1, "a,b"), (2, None), (3, ""), (3, "")]
    second = [(4, 'q"x\ny'), (None, " lead")]
    add_parquet(spark, first, schema, src, "part1")
    jobs.rows_to_csv(spark.readStream.schema(schema).parquet(src), f"{base}/csv", f"{base}/cp", None)
    add_parquet(spark, second, schema, src, "part2")
    jobs.rows_to_csv(spark.readStream.schema(schema).parquet(src), f"{base}/csv", f"{base}/cp", None)
    jobs.rows_to_csv(spark.readStream.schema(schema).parquet(src), f"{base}/csv", f"{base}/cp", None)
    back = files.read_csv(spark, schema, f"{base}/csv")
    assert spark_rows(back) == spark_rows(spark.createDataFrame(first + second, schema))


def record(partition, offset, value):
    return (b"k", value, "source_topic", partition, offset, None, 0)


def test_dedup_relay_across_restarts(spark):
    base = fresh(spark)
    src = f"{base}/topic"
    schema = topics.RECORD_SCHEMA
    # made-up broker records, one delivered twice and one undecodable
    add_parquet(spark, [record(0, 0, b'{"a":"x","b":1}'), record(0, 1, b'{"b":4}'), record(1, 0, b"{bad")],
                schema, src, "part1")
    spec = topics.TopicSpec(topic="source_topic", folder=src)
    outputs = jobs.TopicOutputs(sink=topics.TopicSpec(topic="sink_topic", folder=f"{base}/sink"),
                                dead_letters=f"{base}/dead")
    jobs.relay(topics.read_topic(spark, spec), outputs, f"{base}/cp", dedupe=True)
    add_parquet(spark, [record(0, 0, b'{"a":"x","b":1}'), record(0, 2, b'{"a":5}'), record(1, 1, None)],
                schema, src, "part2")
    jobs.relay(topics.read_topic(spark, spec), outputs, f"{base}/cp", dedupe=True)
    out = sinks.BatchFolder(f"{base}/sink").read(spark, "key BINARY, value STRING").select("value")
    assert sorted(r.value for r in out.collect()) == ['{"a":"5"}', '{"a":"x"}', '{"a":null}']
    dead = sinks.BatchFolder(f"{base}/dead").read(spark, "partition INT, offset BIGINT, reason STRING, value BINARY")
    assert [(r.partition, r.offset, r.reason) for r in dead.collect()] == [(1, 0, "malformed")]


def test_payload_ingest_splits_every_row_once(spark):
    base = fresh(spark)
    src = f"{base}/json"
    rows = [(1, '{"item_id":1,"tag":"a"}'), (2, "[]"), (3, None), (3, None), (4, '{"tag":null}')]
    files.write_json_lines(spark.createDataFrame(rows, "id BIGINT, contentstr STRING"), src)
    stream = spark.readStream.schema("id BIGINT, contentstr STRING").json(src)
    jobs.ingest_payloads(stream, f"{base}/table", f"{base}/quarantine", f"{base}/cp")
    table = sinks.BatchFolder(f"{base}/table").read(spark, "id BIGINT, item_id STRING, tag STRING")
    quarantine = sinks.BatchFolder(f"{base}/quarantine").read(spark, "id BIGINT, contentstr STRING, reason STRING")
    assert sorted(tuple(r)[:3] for r in table.collect()) == [(1, "1", "a"), (4, None, None)]
    assert sorted((r.id, r.reason) for r in quarantine.collect()) == [(2, "not_object"), (3, "null"), (3, "null")]


def test_stream_equals_batch_for_counts(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    from rillet.plans import batch, streams

    assert spark_rows(streams.stream_word_count(spark, tables_dir)) == spark_rows(batch.word_count(spark, tables_dir))
    assert spark_rows(streams.stream_top3_lists(spark, tables_dir)) == spark_rows(
        batch.top3_item_lists(spark, tables_dir))


def test_group_offsets_need_a_broker():
    spec = topics.TopicSpec(topic="source_topic", folder="/unused", group_id="test_group")
    assert topics.commit_group_offsets(spec, [("source_topic", 0, 5)]) is False


def test_consumed_offsets_are_next_offsets(spark):
    batch = spark.createDataFrame([("t", 0, 4), ("t", 0, 7), ("t", 1, 2)], "topic STRING, partition INT, offset BIGINT")
    got = sorted(tuple(r) for r in jobs.consumed_offsets(batch, "g").collect())
    assert got == [("g", "t", 0, 8), ("g", "t", 1, 3)]


def test_sql_function_sums_print_once_across_restarts(spark):
    from rillet.functions import udfs
    from rillet.plans.streams import printed_values
    from rillet.plans.udf_jobs import add

    base = fresh(spark)
    src = f"{base}/pairs"
    schema = "a INT, b INT"
    udfs.register(spark, "add", udfs.vectorized(add, "long"))
    add_parquet(spark, [(2147483647, 1), (1, 2)], schema, src, "part1")
    jobs.sql_function_sums(spark, spark.readStream.schema(schema).parquet(src), "add", f"{base}/out", f"{base}/cp")
    add_parquet(spark, [(None, 1), (-2147483648, -1), (1, 2)], schema, src, "part2")
    jobs.sql_function_sums(spark, spark.readStream.schema(schema).parquet(src), "add", f"{base}/out", f"{base}/cp")
    lines = sorted(r.value for r in spark.read.text(f"{base}/out").collect())
    assert lines == sorted(["+I(2147483648)", "+I(3)", "+I(null)", "+I(-2147483649)", "+I(3)"])
    got = sorted((r.v for r in printed_values(spark, f"{base}/out").collect()), key=str)
    assert got == sorted(["2147483648", "3", None, "-2147483649", "3"], key=str)


def test_payload_ingest_resumes_without_repeats(spark):
    base = fresh(spark)
    src = f"{base}/json"
    schema = "id BIGINT, contentstr STRING"
    files.write_json_lines(spark.createDataFrame([(1, '{"item_id":1,"tag":"a"}'), (2, "42")], schema),
                           f"{src}/part1")

    def run():
        stream = spark.readStream.schema(schema).json(f"{src}/*")
        jobs.ingest_payloads(stream, f"{base}/table", f"{base}/quarantine", f"{base}/cp")
        table = sinks.BatchFolder(f"{base}/table").read(spark, "id BIGINT, item_id STRING, tag STRING")
        quarantine = sinks.BatchFolder(f"{base}/quarantine").read(spark, "id BIGINT, contentstr STRING, reason STRING")
        return sorted(r.id for r in table.collect()), sorted(r.id for r in quarantine.collect())

    assert run() == ([1], [2])
    files.write_json_lines(spark.createDataFrame([(3, '{"tag":"b"}'), (1, '{"item_id":1,"tag":"a"}')], schema),
                           f"{src}/part2")
    assert run() == ([1, 1, 3], [2])
    assert run() == ([1, 1, 3], [2])


def test_ingest_records_once_per_identity_across_restarts(spark):
    base = fresh(spark)
    src = f"{base}/topic"
    # made-up broker records: offset 0 delivered in both runs, one empty value, one NULL value
    add_parquet(spark, [record(0, 0, b'{"a":"x","b":1}'), record(0, 1, b""), record(1, 0, None)],
                topics.RECORD_SCHEMA, src, "part1")
    spec = topics.TopicSpec(topic="source_topic", folder=src)
    jobs.ingest_records(topics.read_topic(spark, spec), f"{base}/table", f"{base}/dead", f"{base}/cp")
    add_parquet(spark, [record(0, 0, b'{"a":"x","b":1}'), record(0, 2, b'{"a":"y","b":2147483648}')],
                topics.RECORD_SCHEMA, src, "part2")
    jobs.ingest_records(topics.read_topic(spark, spec), f"{base}/table", f"{base}/dead", f"{base}/cp")
    table = sinks.BatchFolder(f"{base}/table").read(
        spark, "partition INT, offset BIGINT, timestamp TIMESTAMP_NTZ, a STRING, b INT")
    assert sorted((r.partition, r.offset, r.a, r.b) for r in table.collect()) == [(0, 0, "x", 1), (0, 2, "y", None)]
    dead = sinks.BatchFolder(f"{base}/dead").read(spark, "partition INT, offset BIGINT, reason STRING, value BINARY")
    assert [(r.partition, r.offset, r.reason) for r in dead.collect()] == [(0, 1, "empty")]


def test_decode_and_print_resumes(spark):
    from rillet.operators import lookup as lk

    base = fresh(spark)
    src = f"{base}/values"
    lines = spark.createDataFrame([(1, "elm", "oak"), (2, "fox", None), (3, "elm", "ash")],
                                  "line_no BIGINT, key STRING, value STRING")
    dictionary = lk.resolve_latest(lines)
    add_parquet(spark, [("elm",), (None,)], "a STRING", src, "part1")

    def run():
        stream = spark.readStream.schema("a STRING").parquet(src)
        jobs.decode_and_print(stream, "a", dictionary, f"{base}/printed", f"{base}/table", f"{base}/cp")
        printed = sorted(r.value for r in spark.read.text(f"{base}/printed").collect())
        table = sorted((r.a for r in sinks.BatchFolder(f"{base}/table").read(spark, "a STRING").collect()), key=str)
        return printed, table

    assert run() == (["+I(ash)", "+I(unknown)"], ["ash", "unknown"])
    add_parquet(spark, [("fox",), ("Elm",)], "a STRING", src, "part2")
    assert run() == (sorted(["+I(unknown)", "+I(ash)", "+I(null)", "+I(unknown)"]),
                     sorted(["unknown", "ash", None, "unknown"], key=str))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_orders_per_hour_match_sql(spark, which):
    from rillet.plans import batch_sql, streams

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(spark_rows(streams.orders_per_hour_late(spark, tables_dir)),
                     duck_rows(duck(tables_dir), batch_sql.ORDERS_PER_HOUR))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_current_records_match_brute_force(spark, which):
    from rillet.plans import streams

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    current = {}
    for r in sorted(brute_force.rows(tables_dir, "topic_messages"), key=lambda r: r["offset"]):
        reason, a, b = brute_force.decode_message(r["value"])
        if r["topic"] == "source_topic" and r["key"] is not None and reason in (None, "null"):
            current[r["partition"], r["key"]] = (r["offset"], r["timestamp"], a, b) if reason is None else None
    found = streams.topic_current_table(spark, tables_dir).collect()
    assert {(r.partition, bytes(r.key)): tuple(r)[2:] for r in found} == {k: v for k, v in current.items() if v}
    assert len(found) == len({(r.partition, bytes(r.key)) for r in found})


def test_current_records_across_restarts(spark):
    base = fresh(spark)
    src = f"{base}/topic"
    table = sinks.CurrentTable(f"{base}/table", jobs.CURRENT_RECORDS)
    spec = topics.TopicSpec(topic="source_topic", folder=src)

    def run():
        jobs.keep_current_records(topics.read_topic(spark, spec), table, f"{base}/dead", f"{base}/cp")
        return {(r.partition, r.a) for r in table.read(spark).where("NOT deleted").collect()}

    # made-up broker records: the deletion at offset 5 arrives before the value at offset 4
    add_parquet(spark, [record(0, 1, b'{"a":"x"}'), record(1, 1, b'{"a":"z"}'), record(0, 5, None)],
                topics.RECORD_SCHEMA, src, "part1")
    assert run() == {(1, "z")}
    add_parquet(spark, [record(0, 4, b'{"a":"y"}'), record(1, 2, b"{bad")], topics.RECORD_SCHEMA, src, "part2")
    assert run() == {(1, "z")}
    add_parquet(spark, [record(0, 6, b'{"a":"back"}')], topics.RECORD_SCHEMA, src, "part3")
    assert run() == {(0, "back"), (1, "z")}


def test_a_batch_rewrites_only_the_parts_it_touches(spark):
    table = sinks.CurrentTable(f"{fresh(spark)}/table", "k BIGINT, n BIGINT")
    total = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    table.merge(spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("long").alias("n")), ["k"], 0, total)
    before = table._turns(spark, 1)
    one = spark.createDataFrame([(7, 5)], "k BIGINT, n BIGINT")
    for _ in range(2):  # the second time as after a failure
        table.merge(one, ["k"], 1, total)
        assert {r.k: r.n for r in table.read(spark).collect()} == {n: 6 if n == 7 else 1 for n in range(100)}
    after = table._turns(spark, 2)
    assert len(before) > 20 and sum(before[part] != after[part] for part in before) == 1
    table.merge(one.limit(0), ["k"], 2, total)
    assert table._turns(spark, 3) == after and table.read(spark).count() == 100


def test_sessions_do_not_depend_on_arrival(spark):
    """Made-up records of two devices, in three orders and batch layouts, with redelivered copies and restarts."""
    import random
    from datetime import datetime, timedelta

    rng, start = random.Random(3), datetime(2026, 3, 2, 23, 40)
    times = [(key, start + timedelta(minutes=m)) for key in (b"a", b"b") for m in (0, 30, 60, 91, 500, 500, 530, 561, 590)]
    rows = [(bytearray(key), None, "source_topic", n % 2, n, time, 0) for n, (key, time) in enumerate(times)]
    rows.append((None, None, "source_topic", 0, 99, start, 0))
    minutes = [(0, 60, 3), (91, 91, 1), (500, 530, 3), (561, 590, 2)]
    want = sorted((key, start + timedelta(minutes=a), start + timedelta(minutes=b), n) for key in (b"a", b"b")
                  for a, b, n in minutes)
    for parts in (1, 2, 5):
        base = fresh(spark)
        table = sinks.CurrentTable(f"{base}/sessions", jobs.SESSIONS)
        shuffled = rng.sample(rows, len(rows)) + rng.sample(rows, 3)
        for n in range(parts):
            add_parquet(spark, shuffled[n::parts], topics.RECORD_SCHEMA, f"{base}/topic", f"part{n}")
            spec = topics.TopicSpec(topic="source_topic", folder=f"{base}/topic")
            jobs.keep_sessions(topics.read_topic(spark, spec), table, f"{base}/cp")
        assert sorted((bytes(r[0]), *r[1:]) for r in table.read(spark).collect()) == want
