"""Decoding and encoding messages, and feed payload verdicts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import jsonio as J
from trafficlens.schemas import REPORT_FIELDS, REPORT_SCHEMA
from trafficlens.sources.feed import good_polls, poll_elements


def _messages(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_encode_then_decode_gives_the_row_back(spark, sf0001):
    from trafficlens.sources.tables import read_table

    reports = read_table(spark, sf0001, "reports").where(F.col("dataId").isNotNull())
    encoded = reports.select(*REPORT_FIELDS, J.encode_report(REPORT_FIELDS).alias("value"))
    named = encoded.select(F.struct(*REPORT_FIELDS).alias("sent"), J.utf8_text("value").alias("text"))
    back = J.with_decoded(named, "text", keep=["sent"]).select("sent.*", F.struct(*REPORT_FIELDS, "corrupt").alias("d"))
    mism = back.where(
        ~F.reduce(
            F.array(*[F.col(f).eqNullSafe(F.col("d")[f]) | (F.isnan(F.col(f)) if REPORT_SCHEMA[f].dataType == T.DoubleType() else F.lit(False)) for f in REPORT_FIELDS]),
            F.lit(True),
            lambda acc, x: acc & x,
        )
    )
    assert mism.count() == 0
    assert back.where(F.col("d.corrupt")).count() == 0
    # Null fields are written out, not dropped.
    sample = encoded.where(F.col("addr").isNull()).select(J.utf8_text("value")).first()[0]
    assert json.loads(sample)["addr"] is None and len(json.loads(sample)) == 21


def test_payload_verdicts_and_elements(spark):
    rows = [
        (1, 200, "[]"),
        (2, 200, '[{"dataId": "x"}, {"dataId": 5, "k": null}, {"dataId": "z", "extra": [1, 2]}]'),
        (3, 200, '{"error": "x"}'),
        (4, 200, "[{"),
        (5, 500, None),
        (6, 200, None),
    ]
    df = spark.createDataFrame(rows, "poll_id long, http_status int, payload string")
    got = {r.poll_id: r.s for r in df.select("poll_id", J.payload_status("http_status", "payload").alias("s")).collect()}
    assert got == {1: "ok", 2: "ok", 3: "not_array", 4: "malformed", 5: "http_error", 6: "malformed"}
    elems = (
        df.where(F.col("poll_id") <= 2)
        .select("poll_id", F.posexplode(J.payload_elements("payload")).alias("position", "element"))
        .withColumn("data_id", J.json_string_field("element", "dataId"))
        .orderBy("poll_id", "position")
        .collect()
    )
    assert [(e.poll_id, e.position, e.data_id) for e in elems] == [(2, 0, "x"), (2, 1, None), (2, 2, "z")]
    assert json.loads(elems[1].element) == {"dataId": 5, "k": None}
    assert json.loads(elems[2].element)["extra"] == [1, 2]


def test_round_trip_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12))
    num = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
    day = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
    row = st.fixed_dictionaries({"dataId": st.text(min_size=1, max_size=8), "trmnId": text, "addr": text, "vhcleSped": num, "trsmDy": day})

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(row, min_size=1, max_size=30))
    def check(rows):
        full = [tuple(r.get(f) for f in REPORT_FIELDS) for r in rows]
        df = spark.createDataFrame(full, REPORT_SCHEMA)
        texts = df.select(J.utf8_text(J.encode_report(REPORT_FIELDS)).alias("text"))
        back = J.with_decoded(texts, "text", keep=[]).drop("corrupt", "_shape")
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)

    check()


def test_json_is_judged_by_the_whole_text(spark):
    # Invented texts: whole values, and values with something before or after.
    shapes = {
        '{"dataId":"a"}': "object", ' \n\t{"dataId":"a"} \r\n': "object", '{"dataId":"a"} xyz': "invalid",
        '{"dataId":"a"}}': "invalid", "{'dataId':'a'}": "invalid", '[{"a":1}] x': "invalid", '\n[{"a":1}]': "array",
        '{"a":1},{"b":2}': "invalid", '[1],[2': "invalid", 
        '{"dataId":"a"},0] xyz': "invalid", '{"a":NaN}': "invalid", "[Infinity]": "invalid", "1,0]": "invalid", "null": "scalar", "7": "scalar", "": "empty", " ": "invalid", None: "empty",
    }
    df = spark.createDataFrame([(t,) for t in shapes], "t string")
    assert {r.t: r.s for r in df.select("t", J.json_shape("t").alias("s")).collect()} == shapes


def test_polls_are_judged_by_the_whole_payload(spark):
    # Invented payloads; all but the last two are no JSON.
    texts = ['[{"dataId":"a"}] x', "[{'dataId':'b'}]", '[{"dataId":NaN}]', '[{"dataId":"c"}],0] y', "[]", '[{"dataId":"d"}]']
    polls = spark.createDataFrame([(k, 200, t) for k, t in enumerate(texts)], "poll_id long, http_status int, payload string")
    assert [(r.poll_id, r.data_id) for r in poll_elements(polls).collect()] == [(5, "d")]
    assert sorted(r.poll_id for r in good_polls(polls).collect()) == [4, 5]
