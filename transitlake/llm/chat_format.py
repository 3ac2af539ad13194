"""Chat formatting: one training string per conversation, with the spans a
loss may be taken on, and its exact inverse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, NEXT, END = "<|turn|>", "<|says|>", "<|next|>", "<|end|>"

PART = 256
"""Code points in the parts that a formatted string is read in."""


def escape(text: Column) -> Column:
    r"""Text in which no control string can occur: ``\`` doubles, ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` needs it for every
    element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_sums(sizes: Column) -> Column:
    """Sums of all elements up to each, by adding what stands 1, 2, 4 ... places before."""
    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(sizes))).cast("int")), sizes, lambda sums, k: F.transform(
        sums, lambda v, i: v + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0).cast("bigint"))))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` from rows of ``conv_id, turn, role, text``.

    Turns are sorted by number; rows that share a number by role, then text, and
    repeated rows all stay.  Adjacent turns of one role merge into one block
    whose texts are parted by a marker, so that nothing is lost:
    ``<|turn|>role<|says|>text<|next|>text<|end|>``.  ``loss_spans`` holds the
    start (from 0) and length in code points of each text of ``loss_role``
    inside ``formatted``.  Null roles and texts count as empty, a null turn
    number sorts first, other columns are ignored, no rows give no rows.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    # What stands before each text: a new block, or the marker between merged turns.
    def piece(t, i):
        last = F.get("turns", i - 1)["role"]
        head = F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))
        return F.struct(
            F.when(i == 0, head).when(last == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), head)).alias("lead"),
            escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss"))

    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    ends = _running_sums(F.transform("pieces", lambda p: (F.length(p["lead"]) + F.length(p["text"])).cast("bigint")))

    def span(p, end):
        size = F.length(p["text"]).cast("bigint")
        return F.when(p["loss"], F.struct((end - size).alias("start"), size.alias("length")))

    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.array_compact(F.zip_with("pieces", ends, span)).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The turns (``role, text``) that a formatted string was made of."""
    blocks = F.split(F.regexp_replace(formatted, r"<[|]end[|]>\z", ""), r"<[|]end[|]>", -1)

    def turns(block):
        parts = F.split(block, r"<[|]says[|]>", 2)
        role = unescape(F.regexp_replace(F.get(parts, F.lit(0)), r"\A<[|]turn[|]>", ""))
        return F.transform(F.split(F.get(parts, F.lit(1)), r"<[|]next[|]>", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss spans, unescaped, in order.  The string is cut into
    parts first, so that no span is looked for from its very start."""
    def text(parts, s):
        first = F.floor(s["start"] / PART).cast("int")
        over = F.floor((s["start"] + s["length"]) / PART).cast("int") - first + 1
        return F.substring(F.array_join(F.slice(parts, first + 1, over), ""), (s["start"] - first * PART + 1).cast("int"), s["length"].cast("int"))

    return _with(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)),
                 lambda parts: F.transform(spans, lambda s: unescape(text(parts, s))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats every conversation and reports what can be read back from the
    result: its turns, the text under the loss, and the length."""
    f = format_conversations(turns).select("*", parse_turns(F.col("formatted")).alias("turns"))
    lost = F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "")
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return f.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(lost).cast("bigint").alias("loss_chars"), F.sha2(lost, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
