"""Values in Avro's binary encoding, read under the schema that wrote them.

Spark's own ``from_avro`` takes one schema for a whole column and needs a
module that isn't part of every installation; messages of a topic name their
schema one by one.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from decimal import Decimal
from io import BytesIO
from typing import Any

Reader = Callable[[BytesIO], Any]


def _take(data: BytesIO, n: int) -> bytes:
    part = data.read(n) if n >= 0 else b""
    if len(part) != n:
        raise ValueError("the body ends inside a value")
    return part


def _long(data: BytesIO) -> int:
    """A zigzag number in groups of seven bits, lowest first."""
    value = 0
    for shift in range(0, 70, 7):
        byte = _take(data, 1)[0]
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (value >> 1) ^ -(value & 1)
    raise ValueError("a number has more than 64 bits")


def _bytes(data: BytesIO) -> bytes:
    return _take(data, _long(data))


def _choose(options: list, data: BytesIO) -> Any:
    at = _long(data)
    if not 0 <= at < len(options):
        raise ValueError("no such branch or symbol")
    return options[at]


def _items(data: BytesIO, item: Reader) -> list:
    """Items of an array or map: blocks with a count each, ended by an empty one."""
    found = []
    while n := _long(data):
        if n < 0:  # the block's size in bytes follows
            n = -n
            _long(data)
        for _ in range(n):
            before = data.tell()
            found.append(item(data))
            if data.tell() == before:
                raise ValueError("items without content")
    return found


PRIMITIVES: dict[str, Reader] = {
    "null": lambda data: None,
    "boolean": lambda data: _take(data, 1) != b"\0",
    "int": _long,
    "long": _long,
    "float": lambda data: struct.unpack("<f", _take(data, 4))[0],
    "double": lambda data: struct.unpack("<d", _take(data, 8))[0],
    "bytes": _bytes,
    "string": lambda data: _bytes(data).decode(),
}


def _reader(schema: Any, named: dict[str, Reader]) -> Reader:
    if isinstance(schema, str):
        return PRIMITIVES[schema] if schema in PRIMITIVES else lambda data: named[schema.rpartition(".")[2]](data)
    if isinstance(schema, list):
        branches = [_reader(s, named) for s in schema]
        return lambda data: _choose(branches, data)(data)
    kind = schema["type"]
    if kind == "record":
        fields = [(f["name"], _reader(f["type"], named)) for f in schema["fields"]]
        read: Reader = lambda data: {name: of(data) for name, of in fields}
    elif kind == "enum":
        read = lambda data: _choose(schema["symbols"], data)
    elif kind == "fixed":
        read = lambda data: _take(data, schema["size"])
    elif kind == "array":
        item = _reader(schema["items"], named)
        return lambda data: _items(data, item)
    elif kind == "map":
        value = _reader(schema["values"], named)
        return lambda data: dict(_items(data, lambda d: (PRIMITIVES["string"](d), value(d))))
    else:
        read = _reader(kind, named)
    if schema.get("logicalType") == "decimal":
        digits, scale = read, schema.get("scale", 0)
        read = lambda data: Decimal(int.from_bytes(digits(data), "big", signed=True)).scaleb(-scale)
    if "name" in schema:
        named[schema["name"].rpartition(".")[2]] = read
    return read


def body_reader(schema: str) -> Callable[[bytes], Any]:
    """A function from a message body to its value; it raises ValueError unless the body is exactly one value."""
    read = _reader(json.loads(schema), {})

    def whole(body: bytes) -> Any:
        data = BytesIO(body)
        value = read(data)
        if data.read(1):
            raise ValueError("bytes follow the value")
        return value
    return whole
