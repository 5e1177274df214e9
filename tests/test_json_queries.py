"""JSON payload and topic queries against brute-force Python versions."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rillet.plans import batch, streams, udf_jobs

from . import brute_force as ref
from .conftest import assert_same_rows, spark_rows

WHICH = ["sf0.01", "odd"]


def tables(which: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], which)


@pytest.mark.parametrize("which", WHICH)
def test_json_attrs(spark, which):
    assert_same_rows(spark_rows(batch.json_attrs(spark, tables(which))), ref.json_attrs(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_udf_scalar_map_equals_json_attrs(spark, which):
    got = spark_rows(udf_jobs.udf_scalar_map(spark, tables(which)))
    assert_same_rows(got, ref.json_attrs(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_map_get(spark, which):
    want = Counter()
    for (ident, content), n in ref.json_attrs(tables(which)).items():
        m = dict(content)
        want[(ident, m.get("item_id"), m.get("tag"), None)] += n
    assert_same_rows(spark_rows(batch.map_get(spark, tables(which))), want)


@pytest.mark.parametrize("which", WHICH)
def test_json_attr_filter(spark, which):
    got = spark_rows(batch.json_attr_filter(spark, tables(which)))
    assert_same_rows(got, ref.attr_filter(tables(which), "b"))


@pytest.mark.parametrize("which", WHICH)
def test_payload_quarantine(spark, which):
    got = spark_rows(batch.payload_quarantine(spark, tables(which)))
    assert_same_rows(got, ref.quarantine(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_payload_tag_counts(spark, which):
    got = spark_rows(batch.payload_tag_counts(spark, tables(which)))
    assert_same_rows(got, ref.tag_counts(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_topic_decode(spark, which):
    assert_same_rows(spark_rows(batch.topic_decode(spark, tables(which))), ref.topic_decode(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_topic_dead_letter(spark, which):
    got = spark_rows(batch.topic_dead_letter(spark, tables(which)))
    assert_same_rows(got, ref.dead_letters(tables(which)))


@pytest.mark.parametrize("which", WHICH)
def test_topic_relay_job(spark, which):
    got = Counter()
    for (value,), n in spark_rows(streams.topic_relay_job(spark, tables(which))).items():
        parsed = json.loads(value)
        assert list(parsed) == ["a"]
        got[parsed["a"]] += n
    assert_same_rows(got, ref.relay_values(tables(which), dedupe=False))


@pytest.mark.parametrize("which", WHICH)
def test_topic_dedup_relay(spark, which):
    got = Counter()
    for (part, off, value), n in spark_rows(streams.topic_dedup_relay(spark, tables(which))).items():
        got[((part, off), json.loads(value)["a"])] += n
    assert_same_rows(got, ref.relay_values(tables(which), dedupe=True))


@pytest.mark.parametrize("which", WHICH)
def test_topic_ingest_table(spark, which):
    got = spark_rows(streams.topic_ingest_table(spark, tables(which)))
    want = Counter({k: 1 for k in ref.topic_decode(tables(which), with_time=True)})
    assert_same_rows(got, want)


# Made-up payloads covering each edge of the strict JSON rules.
EDGE_PAYLOADS = [
    (1, '{"item_id":123,"tag":"a"}', None, {"item_id": "123", "tag": "a"}),
    (2, '{"tag":"a"}', None, {"tag": "a"}),
    (3, '{"item_id":null,"tag":"a"}', None, {"item_id": "None", "tag": "a"}),
    (4, '{"item_id":7,"tag":null}', None, {"item_id": "7", "tag": None}),
    (5, '{"item_id":7,"tag":"b","tag":"a"}', None, {"item_id": "7", "tag": "a"}),
    (6, '{"item_id":true,"tag":"\\u0061"}', None, {"item_id": "true", "tag": "a"}),
    (7, '{"item_id":[1, 2],"tag":5}', None, {"item_id": "[1,2]", "tag": "5"}),
    (8, '{"item_id":812.5}', None, {"item_id": "812.5"}),
    (801, '{"item_id":1.50,"tag":[12345678901234567.89]}', None, {"item_id": "1.50", "tag": "[12345678901234567.89]"}),
    (802, '42 }', "malformed", None), (803, '[] }', "malformed", None), (804, '"x" }', "malformed", None),
    (805, 'true}', "malformed", None), (806, '{"tag":"a"},{}', "malformed", None),
    (9, '{}', None, {}),
    (10, '[]', "not_object", None),
    (11, '42', "not_object", None),
    (12, 'null', "not_object", None),
    (13, '{bad', "malformed", None),
    (14, '', "empty", None),
    (15, None, "null", None),
    (16, '   ', "malformed", None),
    (17, "{'tag':'a'}", "malformed", None),
    (18, '{"item_id":01}', "malformed", None),
    (19, '{"item_id":1} x', "malformed", None),
    (20, '{"item_id":1}}', "malformed", None),
    (21, '{"a":1} {"b":2}', "malformed", None),
    (22, '{"item_id":NaN}', "malformed", None),
    (23, ' {\n "item_id" : 5 ,\n "tag" : "c" }\n', None, {"item_id": "5", "tag": "c"}),
    (24, '{"m":{"n":[1,{"o":[2]}]},"tag":"x}"}', None, {"tag": "x}"}),
    (25, '{"q":"\\"}","tag":"y"}', None, {"tag": "y"}),
    (26, '{"d":[[[[[[[[1]]]]]]]],"tag":"deep"}', None, {"tag": "deep"}),
    (27, '{"item_id":1,}', "malformed", None),
    (28, '{"tag":"a"}]', "malformed", None),
    (29, '{"tag":"\\ud800x","n":{"z":1}}', None, {"tag": "?x"}),
    (31, '{"tag":"\\ud800y"}', None, {"tag": "?y"}),
    (30, '{"item_id":0.0,"tag":"\\ud83d\\ude00"}', None, {"item_id": "0.0", "tag": "\U0001F600"}),
]

# Made-up payloads of sizes that parsers refuse by default: a long number, and deep nesting in a value that is read.
DEEP = '{"x":[' * 50000 + "1" + "]}" * 50000
EDGE_PAYLOADS += [
    (40, '{"item_id":' + "7" * 5000 + ',"tag":-0}', None, {"item_id": "7" * 5000, "tag": "0"}),
    (41, '{"tag":"a","item_id": ' + DEEP + "}", None, {"item_id": DEEP, "tag": "a"}),
    (42, "[" * 100000 + "]" * 100000, "not_object", None),
    (43, '{"tag":' + "[" * 100000, "malformed", None),
]


def test_edge_payloads(spark):
    from pyspark.sql import functions as F

    from rillet.functions.payloads import attribute_map, with_payload_fields

    df = spark.createDataFrame([(i, t) for i, t, _r, _c in EDGE_PAYLOADS], "id BIGINT, contentstr STRING")
    out = with_payload_fields(df, "contentstr", batch.PAYLOAD_KEYS, "f").select(
        "id", F.col("f.reason").alias("reason"),
        F.when(F.col("f.reason").isNull(), attribute_map(F.col("f"), batch.PAYLOAD_KEYS)).alias("content"))
    got = {r["id"]: (r["reason"], r["content"]) for r in out.collect()}
    for i, _t, reason, content in EDGE_PAYLOADS:
        assert got[i] == (reason, content), (i, got[i])


def test_edge_payloads_brute_force_agrees():
    for i, text, reason, content in EDGE_PAYLOADS:
        if i >= 40:
            continue  # beyond the built-in parser
        r, obj = ref.parse_object(text)
        assert r == reason
        if obj is not None and i not in (29, 31):
            assert ref.content_map(obj) == content


_scalars = st.one_of(st.none(), st.booleans(), st.integers(-2**40, 2**40),
                     st.floats(allow_nan=False, allow_infinity=False, width=32),
                     st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3),
    st.dictionaries(st.sampled_from(["item_id", "tag", "x", "n"]), inner, max_size=3)), max_leaves=8)
_objects = st.dictionaries(st.sampled_from(["item_id", "tag", "meta", "src"]), _values, max_size=4)


@st.composite
def payload_texts(draw):
    obj = draw(_objects)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()),
                      separators=draw(st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")])))
    mutation = draw(st.sampled_from(["none", "none", "trail", "truncate", "array", "pad", "dupkey"]))
    if mutation == "trail":
        text += draw(st.sampled_from([" x", "}", "]", " {}", ",1", "\n{\"a\":1}"]))
    elif mutation == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif mutation == "array":
        text = "[" + text + "]"
    elif mutation == "pad":
        text = " \n" + text + "\t\r\n"
    elif mutation == "dupkey" and text.endswith("}") and len(text) > 2:
        text = text[:-1] + ', "tag": "dup"}'
    return text


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payload_texts(), min_size=1, max_size=25))
def test_jvm_and_python_paths_agree_on_generated_payloads(spark, texts):
    from pyspark.sql import functions as F

    from rillet.functions.payloads import attribute_map, with_payload_fields

    df = spark.createDataFrame(list(enumerate(texts)), "id BIGINT, contentstr STRING")
    out = with_payload_fields(df, "contentstr", batch.PAYLOAD_KEYS, "f").select(
        "id", F.col("f.reason").alias("reason"),
        F.when(F.col("f.reason").isNull(), attribute_map(F.col("f"), batch.PAYLOAD_KEYS)).alias("content"))
    got = {r["id"]: (r["reason"], r["content"]) for r in out.collect()}
    for i, text in enumerate(texts):
        reason, obj = ref.parse_object(text)
        want_content = None if obj is None else ref.content_map(obj)
        got_reason, got_content = got[i]
        assert got_reason == reason, (text, got[i])
        if obj is not None:
            # Object values may list their keys in another order; compare them parsed.
            assert {k: _canon(v) for k, v in got_content.items()} == \
                   {k: _canon(v) for k, v in want_content.items()}, text


def _canon(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def test_python_fallback_runs_once_per_row(spark):
    plan = batch.json_attr_filter(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("parseJson") == 1


def test_topics_and_user_functions_take_large_json(spark):
    from rillet.functions.json_fields import with_binary_object_fields

    text = '{"a":' + "1" * 5000 + ',"b":12,"c":' + "[" * 100000 + "]" * 100000 + "}"
    row = with_binary_object_fields(spark.createDataFrame([(bytearray(text.encode()),)], "value BINARY"), "value", ["a", "b"])
    found = row.first()["_f"]
    assert (found["reason"], found["a_text"], found["b_int"]) == (None, "1" * 5000, 12)
    assert udf_jobs.parse_payload('{"tag":' + DEEP + ',"item_id":null}') == {"tag": DEEP, "item_id": "None"}
