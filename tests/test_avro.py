"""Avro bodies: values written by hand in the encoding, and messages under several schemas."""

import json
import struct
from decimal import Decimal

import pytest

from shelfsearch.functions.avro import body_reader
from shelfsearch.operators.records import decode_framed_avro

PLAIN = json.dumps({"type": "record", "name": "event", "fields": [
    {"name": "product_id", "type": "int"}, {"name": "price", "type": "double"}, {"name": "size", "type": "string"}]})
OTHER = json.dumps({"type": "record", "name": "event", "fields": [
    {"name": "season", "type": {"type": "enum", "name": "Season", "symbols": ["spring", "fall"]}},
    {"name": "note", "type": ["null", "string"]},
    {"name": "price", "type": {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}},
    {"name": "product_id", "type": ["null", "long"]}]})


@pytest.mark.parametrize("schema, body, value", [
    ("int", b"\x03", -2), ("long", b"\x80\x01", 64), ("boolean", b"\x01", True), ("string", b"\x04\xc3\xa9", "é"),
    (["null", "string"], b"\x00", None), (["null", "string"], b"\x02\x02a", "a"),
    ({"type": "array", "items": "int"}, b"\x04\x02\x04\x01\x02\x06\x00", [1, 2, 3]),
    ({"type": "map", "values": "int"}, b"\x02\x02a\x02\x00", {"a": 1}),
    ({"type": "fixed", "name": "two", "size": 2}, b"ab", b"ab"),
    ({"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}, b"\x04\xff\x38", Decimal("-2.00")),
])
def test_values(schema, body, value):
    assert body_reader(json.dumps(schema))(body) == value


@pytest.mark.parametrize("schema, body", [
    ("int", b""), ("int", b"\x02\x02"), ("string", b"\x08ab"), ("string", b"\x01"), ("string", b"\x02\xff"),
    ("long", b"\xff" * 11), (["null"], b"\x02"), ({"type": "array", "items": "null"}, b"\xfe\xff\xff\xff\x0f\x00")])
def test_broken_bodies(schema, body):
    with pytest.raises(ValueError):
        body_reader(json.dumps(schema))(body)


def test_messages_under_their_schemas(spark):
    def frame(schema_id, body):
        return bytearray(b"\0" + schema_id.to_bytes(4, "big") + body)

    plain = b"\x0e" + struct.pack("<d", 12.5) + b"\x0asmall"
    other = b"\x02" + b"\x00" + b"\x04\x04\xe2" + b"\x02\x0e"
    beyond_int = b"\x00\x00\x04\x04\xe2\x02" + b"\x80\x80\x80\x80\x20"
    values = [frame(1, plain), frame(2, other), frame(2, beyond_int), frame(9, plain), frame(1, plain[:-2]),
              frame(1, plain + b"\0"), frame(1, b""), bytearray(b"\1" + bytes(9)), bytearray(), None]
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value binary")
    got = decode_framed_avro(rows, {1: PLAIN, 2: OTHER}).orderBy("offset").collect()
    assert [(r["status"], r["schema_id"], r["product_id"], r["price"], r["size"], r["season"]) for r in got] == [
        ("decoded", 1, 7, 12.5, "small", None), ("decoded", 2, 7, 12.5, None, "fall"),
        ("decoded", 2, None, 12.5, None, "spring"), ("unknown schema", 9, None, None, None, None),
        *[("broken body", 1, None, None, None, None)] * 3, *[("unframed", None, None, None, None, None)] * 3]
