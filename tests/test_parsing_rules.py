"""Edge cases of the feed rules: event time, measures, payload parsing, encoding.
All inputs here are made up for the test."""

import datetime as dt
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherwire.functions import (
    decode_utf8, feed_records, is_json_object, is_json_string, member, parse_feed, parse_instant, parse_object, to_float32, to_reading_message
)
from weatherwire.operators import messages as M
from weatherwire.operators import readings as R
from weatherwire.spec import FEED_SCHEMA, TOPIC_SCHEMA

TIME_CASES = [
    ("2023-10-20T12:05:07Z", (2023, "Oct", 20, "9:05:7")),
    ("2024-01-01T02:59:07Z", (2023, "Dec", 31, "23:59:7")),
    ("2024-01-01T03:00:00Z", (2024, "Jan", 1, "0:00:0")),
    ("2024-03-01T01:05:09Z", (2024, "Feb", 29, "22:05:9")),
    ("2023-10-20T12:05:07-03:00", (2023, "Oct", 20, "12:05:7")),
    ("2023-10-20 12:05:07", (2023, "Oct", 20, "9:05:7")),
    ("2023-09-20T12:05:07.999Z", (2023, "Sep", 20, "9:05:7")),
    ("2023-10-20", (2023, "Oct", 19, "21:00:0")),
    ("1988-01-15T12:00:00Z", (1988, "Jan", 15, "10:00:0")),
    ("2024-01-01T00:00:00+00:00", (2023, "Dec", 31, "21:00:0")),
    ("bad", (None, None, None, None)),
    ("", (None, None, None, None)),
    ("0000-00-00T00:00:00Z", (None, None, None, None)),
    ("1704067200", (None, None, None, None)),
    ("2024-01-01T10", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def _topic_rows(spark, payloads):
    rows = [(b"1", p, "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_calendar_columns_any_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIME_CASES], "created_at string")
        msgs = df.select(F.col("created_at"), parse_instant(F.col("created_at")).alias("event_time"),
                         *[F.lit(None).cast("string").alias(f) for f in ("field3", "field4", "field6")])
        got = [tuple(r)[:4] for r in R.readings_wide(msgs, keep=[]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in TIME_CASES]


MEASURES = [
    ("27.3", 27.3), (" 1.5 ", 1.5), ("1.5\r\n", 1.5), ("1e2", 100.0), ("", None), ("abc", None),
    ("1,5", None), ("n/a", None), ("nan", "nan"), ("NaN", "nan"), ("inf", math.inf), ("-Infinity", -math.inf),
    ("1e39", math.inf), ("16777217", 16777216.0), ("-127", -127.0), ("101325", 101325.0),
    ("1.5f", None), ("1_000", None), ("0x1p3", None), (None, None),
]


def test_measure_cast(spark):
    df = spark.createDataFrame([(t,) for t, _ in MEASURES], "t string")
    got = [r[0] for r in df.select(to_float32(F.col("t"))).collect()]
    for (text, want), value in zip(MEASURES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        elif want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want, rel=1e-7), text


def test_payload_parse_is_permissive(spark):
    payloads = [
        b'{"created_at":"x","entry_id":"5","field3":27.30,"field4":{"a":1},"Field6":"1","extra":true}',
        b'{"created_at":"2024-01-01T00:00:00Z","entry_id":5,"fie',
        b"-1", b"[]", b"null", b"", b"{}", None,
        b'{"created_at":"a\xff b","entry_id":7}',
    ]
    got = [tuple(r) for r in M.payload_parse(_topic_rows(spark, payloads)).orderBy("offset").collect()]
    assert got[0][2:] == ("x", None, None, None, "27.3", '{"a":1}', None, None)
    for row in got[1:8]:
        assert row[2:] == (None,) * 8
    assert got[8][2] == "a� b" and got[8][3] == 7


def test_every_message_gives_three_readings(spark):
    payloads = [b"-1", None, b'{"created_at":"2023-10-20T12:05:07Z","field3":"81","field4":"27.3"}']
    long = R.readings_long(M.decode_messages(_topic_rows(spark, payloads)))
    assert long.count() == 9


def test_transformed_json_format(spark):
    df = spark.createDataFrame(
        [(2023, "Oct", 20, "9:05:7", "Humidity", 81.0), (None, None, None, None, "Humidity", None),
         (2023, "Oct", 20, "9:05:7", "Pressure", float("nan")), (2023, "Oct", 20, "9:05:7", "Pressure", 1.0e7)],
        "Year int, Month string, Day int, Time string, Sensor string, Value float",
    )
    got = [r[0] for r in df.select(to_reading_message("Year", "Month", "Day", "Time", "Sensor", value="Value")).collect()]
    assert got == [
        '{"Year":2023,"Month":"Oct","Day":20,"Time":"9:05:7","Sensor":"Humidity","Value":81.0}',
        '{"Sensor":"Humidity"}',
        '{"Year":2023,"Month":"Oct","Day":20,"Time":"9:05:7","Sensor":"Pressure","Value":"NaN"}',
        '{"Year":2023,"Month":"Oct","Day":20,"Time":"9:05:7","Sensor":"Pressure","Value":1.0E7}',
    ]


def test_floats_print_shortest(spark):
    sizes = 10.0 ** np.random.default_rng(1).uniform(-37, 38.5, 1000)
    values = np.concatenate([sizes, -sizes, [5402000000.0, 1e7, 9999999.0, 1e-3, 9.99e-4, 3.4028235e38]]).astype(np.float32)
    df = spark.createDataFrame([("Pressure", float(v)) for v in values], "Sensor string, Value float")
    for value, text in df.select("Value", to_reading_message("Sensor", value="Value")).collect():
        number = text.removeprefix('{"Sensor":"Pressure","Value":').removesuffix("}")
        assert np.float32(number) == np.float32(value)
        assert ("E" in number) == (abs(value) >= 1e7 or abs(value) < 1e-3)
        shortest = np.format_float_scientific(np.float32(value), unique=True).split("e")[0]
        if "E" in number:
            assert len(number.split("E")[0].removesuffix(".0")) <= len(shortest.removesuffix("."))


def test_quarantine_reasons_in_order(spark):
    payloads = [None, b'{"created_at":"\xff"}', b"[1]", b'{"entry_id":1}', b'{"created_at":5,"entry_id":1}',
                b'{"created_at":"2024-01-01","entry_id":"1"}', b'{"created_at":"2024-01-01","entry_id":1}']
    got = [r["reason"] for r in M.quarantine_split(_topic_rows(spark, payloads)).orderBy("offset").collect()]
    assert got == ["null_value", "invalid_utf8", "not_json_object", "missing_created_at",
                   "bad_created_at", "bad_entry_id", None]


def plain_repair(data: bytes) -> str:
    """Reads a sequence of one to four bytes where there is one, and skips a byte otherwise."""
    text = ""
    while data:
        for size in (1, 2, 3, 4):
            try:
                text, data = text + data[:size].decode(), data[size:]
                break
            except UnicodeDecodeError:
                pass
        else:
            text, data = text + "\ufffd", data[1:]
    return text


def test_decode_replaces_each_invalid_byte(spark):
    """A cut-off sequence counts each of its bytes; bytes made up for the test."""
    cases = {b"a\xffb": "a\ufffdb", None: None, b"\xe2\x82": "\ufffd\ufffd", b"\xe2\x82\xac": "€", b"\xe2\x82 \xac": "\ufffd\ufffd \ufffd", b"\xed\xa0\x80": "\ufffd" * 3}
    rnd = random.Random(4)
    odd = [0x41, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0, 0xC2, 0xDF, 0xE0, 0xE2, 0xED, 0xEF, 0xF0, 0xF1, 0xF4, 0xF5, 0xFF]
    cases |= {b: plain_repair(b) for b in (bytes(rnd.choices(odd, k=rnd.randint(0, 9))) for _ in range(5_000))}
    long = "日本語".encode() * 50_000
    cases[long + b"\xe2"] = long.decode() + "\ufffd"
    df = spark.createDataFrame([(b and bytearray(b), t) for b, t in cases.items()], "v binary, want string")
    assert df.where(~decode_utf8("v").eqNullSafe(F.col("want"))).count() == 0


def test_only_one_complete_object_is_a_payload(spark):
    """Texts made up for the test; all but the first two are no single JSON object."""
    good = ['{"created_at":"x","entry_id":1}', ' {"created_at":"x","entry_id":1}\n']
    bad = [good[0] + t for t in (" tail", good[0], "," + good[0], "]", "}")] + ["{'created_at':'x','entry_id':1}", '{"created_at":"x","entry_id":NaN}', "", "[]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = rows.select("i", parse_feed(F.col("t"))["created_at"].alias("c"), is_json_object(F.col("t")).alias("o")).orderBy("i").collect()
    assert [(r.c, r.o) for r in got] == [("x", True)] * 2 + [(None, False)] * len(bad)


def test_a_repeated_key_has_its_last_value(spark):
    """Texts made up for the test."""
    rows = spark.createDataFrame([('{"created_at":"a","field4":"1","field4":"2"}',), ('{"created_at":1,"created_at":"b"}',), ('{"created_at":"b","created_at":null}',)], "t string")
    record, text = parse_object(F.col("t")), F.col("t")
    got = rows.select(parse_feed(text)["field4"], member(record, "created_at")["value"], is_json_string(text, "created_at"), is_json_object(text)).collect()
    assert [tuple(r) for r in got] == [("2", "a", True, True), (None, "b", True, True), (None, None, False, True)]


def test_a_text_cannot_pass_its_own_check(spark):
    """Texts made up for the test, which hold what a validated payload is wrapped in."""
    tails = ['{"created_at":"1"}', '{"created_at":"1"}]}', ',{"created_at":"1"}', ',{"":"1"}]}', '],"pair":[{},{"created_at":"1"}']
    rows = spark.createDataFrame([('{"created_at":"x"}' + t,) for t in tails], "t string")
    assert rows.where(is_json_object(F.col("t")) | parse_feed(F.col("t"))["created_at"].isNotNull()).count() == 0


def test_validation_adds_little_to_the_plain_parse(spark):
    """One parse does both. Times are compared in the same run, the best of a few."""
    rows = spark.range(150_000).select(F.format_string('{"created_at":"2024-01-01T00:00:00Z","entry_id":%d,"field3":"81.0","field4":"27.3","field6":"1009.1"}', "id").alias("t"))
    rows = rows.coalesce(1).cache()
    rows.count()

    def seconds(parsed) -> float:
        best = math.inf
        for _ in range(4):
            start = time.perf_counter()
            rows.select(F.inline(parsed)).write.format("noop").mode("overwrite").save()
            best = min(best, time.perf_counter() - start)
        return best

    plain = seconds(F.array(F.from_json("t", FEED_SCHEMA)))
    assert seconds(feed_records(F.col("t"))) < 2.2 * plain + 0.2
    rows.unpersist()
