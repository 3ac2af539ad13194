"""Per-snapshot protobuf helpers used inside Spark tasks.

The message classes are built at run time from ``schema.PROTO_MESSAGES`` with
``google.protobuf``'s descriptor pool, so no generated bindings are needed.
``to_arrow`` turns a parsed ``FeedMessage`` into Arrow arrays in the shape of
``schema.HEADER_TYPE`` / ``schema.ENTITY_TYPE``, one column at a time: absent fields
are NULL (defaults are applied later in Spark), repeated fields are lists.
``encode`` is the inverse and serves tests and round trips.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa

from transitlake.schema import PROTO_MESSAGES

_PACKAGE = "transitlake.rt"
_TYPES = {"string": 9, "bool": 8, "int32": 5, "uint32": 13, "int64": 3, "uint64": 4,
          "float": 2, "double": 1, "message": 11}


@lru_cache(maxsize=1)
def message_classes() -> dict:
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="transitlake_rt.proto", package=_PACKAGE,
                                             syntax="proto2")
    for msg_name, fields in PROTO_MESSAGES:
        mp = fdp.message_type.add(name=msg_name)
        for num, name, typ, label, sub in fields:
            fp = mp.field.add(name=name, number=num, type=_TYPES[typ],
                              label=3 if label == "rep" else 1)
            if typ == "message":
                fp.type_name = f".{_PACKAGE}.{sub}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.{name}"))
            for name, _ in PROTO_MESSAGES}


_FIELDS = {name: fields for name, fields in PROTO_MESSAGES}
_INT64_MAX = (1 << 63) - 1


def _expand(values: pa.Array, there: list[bool]) -> pa.Array:
    """Spreads values over the places where they are ``there``; NULL elsewhere."""
    if len(values) == len(there):
        return values
    if not len(values):
        return pa.nulls(len(there), values.type)
    at = np.cumsum(there) - 1
    return values.take(pa.array(at, mask=~np.array(there)))


def _columns(messages: Sequence, msg_name: str, kind: pa.StructType) -> pa.StructArray:
    """Messages of one type as a struct array, built field by field."""
    arrays = []
    for (_num, name, typ, label, sub), field in zip(_FIELDS[msg_name], kind):
        get = attrgetter(name)
        if label == "rep":  # all repeated fields hold messages
            items = [get(m) for m in messages]
            ends = np.cumsum([0, *map(len, items)], dtype=np.int32)
            values = _columns(list(chain.from_iterable(items)), sub, field.type.value_type)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), values, type=field.type))
        elif typ == "message":
            there = [m.HasField(name) for m in messages]
            arrays.append(_expand(_columns([get(m) for m in compress(messages, there)], sub, field.type), there))
        else:
            # A value that isn't zero or empty is there; only others need a second look.
            values = [v or (v if m.HasField(name) else None) for m, v in zip(messages, map(get, messages))]
            if typ == "uint64":  # beyond 63 bits the same bits are kept, read as signed
                values = [v - (1 << 64) if v is not None and v > _INT64_MAX else v for v in values]
            arrays.append(pa.array(values, field.type))
    return pa.StructArray.from_arrays(arrays, fields=list(kind))


def parse(content: bytes):
    """Parse bytes into a FeedMessage; raises on malformed input."""
    fm = message_classes()["FeedMessage"]()
    fm.ParseFromString(content)
    return fm


def to_arrow(fm, header: pa.StructType, entity: pa.StructType) -> tuple[pa.StructArray, pa.StructArray]:
    """The header (one row, NULL if absent) and the entities of a FeedMessage."""
    there = fm.HasField("header")
    return _expand(_columns([fm.header] if there else [], "FeedHeader", header), [there]), _columns(fm.entity, "FeedEntity", entity)


def _fill(msg, msg_name: str, value: dict) -> None:
    for _num, name, typ, label, sub in _FIELDS[msg_name]:
        v = value.get(name)
        if v is None:
            continue
        if label == "rep":
            target = getattr(msg, name)
            for item in v:
                if typ == "message":
                    _fill(target.add(), sub, item)
                else:
                    target.append(item)
        elif typ == "message":
            _fill(getattr(msg, name), sub, v)
            getattr(msg, name).SetInParent()
        else:
            setattr(msg, name, v)


def encode(header: dict | None, entities: list[dict]) -> bytes:
    """Serialise a header and entity list (dicts in the same shape) to bytes."""
    fm = message_classes()["FeedMessage"]()
    if header is not None:
        _fill(fm.header, "FeedHeader", header)
        fm.header.SetInParent()
    for e in entities:
        _fill(fm.entity.add(), "FeedEntity", e)
    return fm.SerializeToString()
