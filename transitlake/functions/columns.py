"""Column functions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def header_time(epoch) -> Column:
    """Epoch seconds to naive UTC wall time, independent of the session zone.

    An absent header time reads as 0, i.e. 1970-01-01 00:00:00.
    """
    return F.timestamp_add("SECOND", F.coalesce(_c(epoch), F.lit(0)), F.expr(EPOCH_NTZ))


def ntz_epoch(ts) -> Column:
    """Naive timestamp to epoch seconds (the inverse of :func:`header_time`)."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), _c(ts))


def cycle_time(cycle_id) -> Column:
    """A cycle id ``yyyyMMddHHmmss`` as a naive UTC timestamp."""
    return F.to_timestamp_ntz(F.lpad(_c(cycle_id).cast("string"), 14, "0"),
                              F.lit("yyyyMMddHHmmss"))


def cycle_epoch(cycle_id) -> Column:
    return ntz_epoch(cycle_time(cycle_id))


def local_hour(epoch, offset_s: int = 3600) -> Column:
    """Hour (0-23) of epoch seconds shifted by a fixed offset (UTC+1 default)."""
    return F.floor(F.pmod(_c(epoch) + F.lit(offset_s), F.lit(86400)) / 3600).cast("int")


def local_date(ts, offset_s: int = 3600) -> Column:
    """Date of a naive UTC timestamp shifted by a fixed offset."""
    return F.to_date(F.timestamp_add("SECOND", F.lit(offset_s), _c(ts)))


def enum_name(code, names: dict[int, str], default: int | None) -> Column:
    """Enum number to name.

    ``default`` is the protobuf default: an absent field, or a number unknown
    to the schema, reads as that value's name.  With ``default=None`` absence
    stays NULL.
    """
    m = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    name = F.try_element_at(m, _c(code))
    if default is None:
        return name
    return F.coalesce(name, F.lit(names[default]))


def translation(items, lang: str = "it", fallback: bool = False) -> Column:
    """Choose one text from a translated string.

    A lone translation wins whatever its language; otherwise the first whose
    language equals ``lang`` exactly (case and region matter); otherwise NULL,
    also when an untagged text exists, unless ``fallback`` takes the first of
    those.  ``items`` is an array of ``struct<text, language>`` (NULL when the string is
    absent).
    """
    a = _c(items)
    first_match = F.get(F.filter(a, lambda t: F.coalesce(t["language"], F.lit("")) == F.lit(lang)), 0)
    if fallback:
        untagged = F.get(F.filter(a, lambda t: F.coalesce(t["language"], F.lit("")) == F.lit("")), 0)
        first_match = F.coalesce(first_match, untagged)
    chosen = F.when(F.size(a) == 1, F.get(a, 0)).otherwise(first_match)
    return F.when(chosen.isNotNull(), F.coalesce(chosen["text"], F.lit("")))


def try_int32(s) -> Column:
    """A string id as a 32-bit integer after trimming spaces, else NULL
    (``'007'`` is 7; ``'A1'``, ``''`` and values beyond 32 bits are NULL)."""
    return F.trim(_c(s)).try_cast("int")


_TIME_PARTS = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss"}


def folder_path(template: str, ts) -> Column:
    """A folder template as a column: ``%Y %m %d %H %M %S`` stand for the zero-padded
    parts of ``ts`` and ``%f`` for its microseconds, unpadded; all else stays as it is."""
    t = _c(ts)
    parts = []
    for piece in re.split("(%[YmdHMSf])", template):
        if piece in _TIME_PARTS:
            parts.append(F.date_format(t, _TIME_PARTS[piece]))
        elif piece == "%f":
            parts.append(F.date_format(t, "SSSSSS").cast("int").cast("string"))
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(F.lit(""), *parts)


def archive_path(path, ts, template: str = "%Y/%m/%d/%H/") -> Column:
    """``<folder><stem>_yyyyMMdd_HHmmss.pb`` for a file stamped at ``ts``, in the folder that
    ``template`` gives (see :func:`folder_path`).

    ``stem`` is the file name up to its first dot; all parts are zero-padded.
    """
    stem = F.substring_index(F.substring_index(_c(path), "/", -1), ".", 1)
    return F.concat(folder_path(template, ts), stem, F.lit("_"), F.date_format(_c(ts), "yyyyMMdd_HHmmss"), F.lit(".pb"))


def rtrim_length(s) -> Column:
    """Character length ignoring trailing spaces (how a VARCHAR limit is judged)."""
    return F.char_length(F.rtrim(_c(s)))


def outside_int32(x) -> Column:
    c = _c(x)
    return (c < F.lit(INT32_MIN)) | (c > F.lit(INT32_MAX))


def non_empty(x) -> Column:
    c = _c(x)
    return c.isNotNull() & (c != F.lit(""))


def from_2000(ts) -> Column:
    """A usable snapshot time: not NULL and not before 2000 (headers without
    time read as 1970)."""
    c = _c(ts)
    return c.isNotNull() & (c >= F.expr("TIMESTAMP_NTZ'2000-01-01 00:00:00'"))
