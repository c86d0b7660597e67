"""Parsing, validation, rendering and unwrapping on small made-up messages, odd ones included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfsearch.functions.text import render_sentence
from shelfsearch.operators import quality, records

GOOD = {"store_id": 31, "product_id": 402718, "count": 12, "price": 48.25, "size": "extra large",
        "ageGroup": "child", "gender": "male", "season": "winter", "fashionType": "core",
        "brandName": "Tesselby", "baseColor": "green", "articleType": "gloves"}


def msg(value: str | None):
    return (None if value is None else value.encode("utf-8"))


def with_(**kw) -> str:
    d = dict(GOOD)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, separators=(",", ":"))


# Made-up messages for the test, many deliberately damaged.
# (value text, expected store_id, expected size, expected price is null, corrupt, reasons)
CASES = [
    (with_(), 31, "extra large", False, False, []),
    (with_(extra="x" * 50), 31, "extra large", False, False, []),
    (with_(store_id="31"), None, "extra large", False, True, ["malformed"]),
    (with_(store_id=31.0), None, "extra large", False, True, ["malformed"]),
    (with_(store_id=3000000000), None, "extra large", False, True, ["malformed"]),
    (with_(price="48.25"), 31, "extra large", True, True, ["malformed"]),
    (with_(size=5), 31, "5", False, False, ["malformed"]),
    (with_(size="Extra Large"), 31, "Extra Large", False, False, ["enum:size"]),
    (with_(size="extra large"), 31, "extra large", False, False, ["enum:size"]),
    (with_(season=...), 31, "extra large", False, False, ["required:season"]),
    (with_(season=None), 31, "extra large", False, False, ["required:season"]),
    (with_(store_id=0, price=99.5), 0, "extra large", False, False, ["range:store_id", "range:price"]),
    (with_(price=95.000000001), 31, "extra large", False, False, ["range:price"]),
    (with_(price=66.960000001), 31, "extra large", False, False, []),
    (with_().replace('"store_id"', '"Store_ID"'), None, "extra large", False, False, ["required:store_id"]),
    (with_().replace('"', "'"), 31, "extra large", False, False, ["malformed"]),
    (with_()[:10], None, None, True, True, ["malformed"]),
    ("[" + with_() + "]", None, None, True, True, ["malformed"]),
    ("null", None, None, True, True, ["malformed"]),
    (json.dumps(with_()), None, None, True, True, ["malformed"]),
    ("", None, None, True, False, ["empty"]),
    (None, None, None, True, False, ["empty"]),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("product_events", 0, i, msg(v)) for i, (v, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    p = records.parse_records(df, with_corrupt=True)
    v = quality.validate_records(df).select("offset", "reasons", "valid")
    return {r["offset"]: r for r in p.join(v, "offset").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_parse_and_validate(parsed, i):
    _, store, size, price_null, corrupt, reasons = CASES[i]
    row = parsed[i]
    assert row["store_id"] == store
    assert row["size"] == size
    assert (row["price"] is None) == price_null
    assert row["corrupt"] == corrupt
    assert list(row["reasons"]) == reasons
    assert row["valid"] == (reasons == [])


def test_price_rounds_to_float(parsed):
    assert parsed[13]["price"] == pytest.approx(66.96, abs=1e-5)


def test_render_sample_and_all_null(spark):
    df = spark.createDataFrame(
        [(402, 905114, 12.5, "3 to 4 years", "child", "unisex", "spring", "outdoor", "Nørre & sons", "sea green", "rain-coat McKay"),
         (None, None, None, None, None, None, None, None, None, None, None),
         (1, 2, 20.0, None, None, None, None, None, None, "blue", None)],
        "store_id int, product_id int, price float, size string, ageGroup string, gender string, season string, "
        "fashionType string, brandName string, baseColor string, articleType string")
    got = [r[0] for r in df.select(render_sentence()).collect()]
    assert got[0] == ("3 To 4 Years Child Unisex Spring Outdoor Nørre & Sons Sea Green Rain-coat Mckay , "
                      "Price: 12.5 , Store Number: 402 , Product Id: 905114")
    assert got[1] == ", Price:  , Store Number:  , Product Id: "
    assert got[2] == "Blue , Price: 20.0 , Store Number: 1 , Product Id: 2"


def test_serialize_round_trip(spark, parsed):
    df = spark.createDataFrame([(17, None, 20.0, "a\"b")], "store_id int, product_id int, price float, size string")
    from shelfsearch.spec import RecordSpec, PRODUCT_SPEC
    spec = RecordSpec(tuple(f for f in PRODUCT_SPEC.fields if f.name in ("store_id", "product_id", "price", "size")))
    out = records.serialize_records(df, spec).first()["json"]
    assert out == '{"store_id":17,"price":20.0,"size":"a\\"b"}'
    back = json.loads(out)
    assert back == {"store_id": 17, "price": 20.0, "size": 'a"b'}


def test_unwrap_payloads(spark):
    plain = with_()
    wrapped = json.dumps({"schema": {"type": "string"}, "payload": plain})
    double = json.dumps(plain)
    df = spark.createDataFrame([(msg(plain),), (msg(wrapped),), (msg(double),), (None,), (msg("{'a':1}"),)],
                               "value binary")
    got = [r["payload"] for r in records.unwrap_payloads(df).collect()]
    assert got == [plain, plain, plain, None, "{'a':1}"]


def test_split_frames(spark):
    body = with_().encode()
    rows = [(b"\x00\x00\x00\x00\x07" + body,), (b"\x01\x00\x00\x00\x07" + body,), (b"\x00\x00",), (None,),
            (b"\x00\x00\x00\x01\x00\xff\xfe",)]
    df = spark.createDataFrame(rows, "value binary")
    got = records.split_frames(df).select("framed", "schema_id", "body").collect()
    assert [r["framed"] for r in got] == [True, False, False, False, True]
    assert got[0]["schema_id"] == 7 and got[0]["body"] == body.decode()
    assert got[4]["schema_id"] == 256 and got[4]["body"] == "��"
    assert got[1]["body"] is None


def test_error_policy_fail_names_position(spark):
    df = spark.createDataFrame([("product_events", 3, 41, msg(with_())), ("product_events", 3, 42, msg("{"))],
                               "topic string, partition int, offset long, value binary")
    with pytest.raises(quality.InvalidRecord, match="partition=3 offset=42"):
        quality.apply_error_policy(quality.validate_records(df), "fail")
    ok = quality.apply_error_policy(quality.validate_records(df.where(F.col("offset") == 41)), "fail")
    assert ok.count() == 1


def test_generated_events_round_trip_through_messages(spark):
    from pyspark.sql import functions as F
    from shelfsearch.sources.generate import as_messages, generate_records
    from shelfsearch.spec import PRODUCT_FIELDS
    ids = spark.range(0, 300).withColumnRenamed("id", "event_id")
    recs = generate_records(ids, seed=3, profile="loose")
    env = recs.withColumns({"key": F.col("event_id").cast("string"), "topic": F.lit("product_events"),
                            "partition": F.lit(0), "offset": F.col("event_id"),
                            "timestamp": F.timestamp_seconds(F.col("event_id"))})
    back = records.parse_records(as_messages(env), keep=("offset",))
    want = sorted(tuple(r) for r in recs.select("event_id", *PRODUCT_FIELDS).collect())
    got = sorted(tuple(r) for r in back.select("offset", *PRODUCT_FIELDS).collect())
    assert got == want
    again = sorted(tuple(r) for r in generate_records(ids.repartition(7), seed=3, profile="loose")
                   .select("event_id", *PRODUCT_FIELDS).collect())
    assert again == want  # values depend on (seed, id, field), not on partitioning


def test_cast_fields_widens_only_named(spark):
    df = spark.createDataFrame([(1, 20.5, "x")], "a int, price float, s string")
    out = records.cast_fields(df, {"price": "double"})
    assert dict(out.dtypes) == {"a": "int", "price": "double", "s": "string"}


# Made-up values: text after the object, repeated keys and numbers that JSON lacks.
@pytest.mark.parametrize("text, reasons, corrupt", [
    (with_() + " garbage", ["malformed"], True),
    (with_() + with_(), ["malformed"], True),
    (with_() + "}", ["malformed"], True),
    (with_() + ',"1"],[1', ["malformed"], True),
    ("  " + with_() + "  ", [], False),
    (with_()[:-1] + ',"store_id":' + json.dumps(json.loads(with_())["store_id"]) + "}", [], False),
    ("   ", ["malformed"], True),
])
def test_only_whole_objects_are_valid(spark, text, reasons, corrupt):
    df = spark.createDataFrame([("product_events", 0, 1, msg(text))], "topic string, partition int, offset long, value binary")
    assert quality.validate_records(df).first()["reasons"] == reasons
    assert records.parse_records(df, with_corrupt=True).first()["corrupt"] == corrupt


def test_dead_letters_can_be_monitored_and_replayed_again(spark):
    df = spark.createDataFrame([("product_events", 0, i, None, msg(v), dt.datetime(2026, 3, 1)) for i, v in
                                enumerate([with_(), "{", with_(season=None)])],
                               "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    dead = quality.dead_letters(quality.validate_records(df))
    assert sorted((r["reason"], r["n_letters"]) for r in quality.monitor_dead_letters(dead).collect()) == [
        ("malformed", 1), ("required:season", 1)]
    for attempt in (2, 3):
        dead = quality.still_dead_letters(quality.replay_dead_letters(dead))
        assert sorted((r["offset"], r["attempt"]) for r in dead.collect()) == [(1, attempt), (2, attempt)]


def test_repeated_keys_need_no_earlier_check(spark):
    """Each user of the strict reader works in a session that has checked nothing before."""
    wrapped = '{"schema":1,"schema":2,"payload":"x"}'
    for use, want in [(lambda df: records.unwrap_payloads(df).select("payload"), "x"),
                      (lambda df: df.select(records.body_is_object(df, F.col("value").cast("string"))), True),
                      (lambda df: records.parse_records(df, keep=(), with_corrupt=True).select("corrupt"), True),
                      (lambda df: quality.validate_records(df).select(F.size("reasons")), 12)]:
        value = '{"price":"1","price":"2"}' if want is True else wrapped
        df = spark.newSession().createDataFrame([(msg(value),)], "value binary")
        assert use(df).first()[0] == want


def test_derived_times_ignore_the_session_zone(spark):
    from shelfsearch.sources.generate import derive_product_events
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    # Half past one UTC on the day when clocks there go back, a made-up event.
    events = session.sql("select 1L as event_id, 2L as user_id, 3.5D as value, timestamp_ntz'2026-10-25 01:30:00.000001' as ts")
    assert derive_product_events(events).select(F.unix_micros("timestamp")).first()[0] == 1792891800000001
