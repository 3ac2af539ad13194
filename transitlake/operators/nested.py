"""Questions about decoded snapshots that are answered within their nested arrays: which
fields a feed sends, and whether a snapshot could break a rule.  Nothing is exploded
or shuffled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import schema as S
from transitlake.functions.columns import outside_int32, try_int32


def _field(item: Column, path: str) -> Column:
    return reduce(lambda at, name: at[name], path.split("."), item)


def source(table: str, column: str, entity: Column, row: Column) -> Column:
    """The feed's own value of a table's column, NULL where it or a message around it is
    absent; for texts, the array of translations."""
    top, _, rest = S.SOURCES[table][column].partition(".")
    inside = {"header": F.col("header"), "row": row, "period": F.get(entity["alert"]["active_period"], 0)}
    return _field(inside[top], rest) if top in inside else _field(entity, f"{top}.{rest}")


def _rows(table: str, entity: Column) -> Column:
    """The array of an entity's rows in a table that can have several."""
    return F.coalesce(_field(entity, S.CHILDREN[table]), F.array())


def _count(table: str, test) -> Column:
    """How many of a snapshot's rows in a table pass ``test(entity, row)``."""
    if table not in S.CHILDREN:
        return F.size(F.filter("entity", lambda e: test(e, e))).cast("bigint")
    return F.aggregate("entity", F.lit(0).cast("bigint"), lambda n, e: n + F.size(F.filter(_rows(table, e), lambda r: test(e, r))))


def field_presence(feeds: DataFrame) -> DataFrame:
    """``cycle_id, table_name, column_name, n_rows, n_absent``: of how many rows each
    column's value is absent from the feed, and not a 0 or an empty text that was sent.
    A text is absent when it has no translation; tables without rows are left out."""

    def absent(table: str, column: str):
        def test(entity: Column, row: Column) -> Column:
            value = source(table, column, entity, row)
            return F.coalesce(F.size(value), F.lit(0)) <= 0 if column in S.TEXTS else value.isNull()

        return test

    def of_table(table: str) -> DataFrame:
        counts = F.array(*[F.struct(F.lit(c).alias("column_name"), _count(table, absent(table, c)).alias("n_absent")) for c in S.SOURCES[table]])
        mine = feeds.where((F.col("feed_kind") == S.KINDS[table]) & F.col("decoded"))
        return mine.select("cycle_id", F.lit(table).alias("table_name"), _count(table, lambda e, r: F.lit(True)).alias("n_rows"), F.inline(counts)).where(
            "n_rows > 0").select("cycle_id", "table_name", "column_name", "n_rows", "n_absent")

    return reduce(DataFrame.union, map(of_table, S.TABLE_NAMES))


def may_break_rules() -> Column:
    """False for decoded snapshots whose rows certainly keep all rules of the tables: ids
    are numbers, alerts have a period, and no value is too long or too large.  Trailing
    spaces and translations that aren't chosen count here, so the few others need the
    exact check."""

    def breaks(table: str, entity: Column, row: Column) -> Column:
        tests = []
        for column, limit in S.LENGTH_LIMITS[table].items():
            value = source(table, column, entity, row)
            if column in S.TEXTS:
                tests.append(F.exists(value, lambda t: F.char_length(t["text"]) > limit))
            elif column in S.ENUMS:
                tests.append(value.isin([code for code, name in S.ENUMS[column].items() if len(name) > limit]))
            else:
                tests.append(F.char_length(value) > limit)
        tests += [outside_int32(source(table, c, entity, row)) for c in S.INT32_COLUMNS.get(table, [])]
        if table not in S.CHILDREN:
            tests.append(try_int32(entity["id"]).isNull())
        if table == "alerts":
            tests.append(F.coalesce(F.size(entity["alert"]["active_period"]), F.lit(0)) <= 0)
        return reduce(lambda a, b: a | b, [F.coalesce(t, F.lit(False)) for t in tests])

    def in_any_row(table: str) -> Column:
        if table in S.CHILDREN:
            return F.exists("entity", lambda e: F.exists(_rows(table, e), lambda r: breaks(table, e, r)))
        return F.exists("entity", lambda e: breaks(table, e, e))

    kinds = {k: [in_any_row(t) for t in S.TABLE_NAMES if S.KINDS[t] == k] for k in S.FEED_KINDS}
    return reduce(lambda a, b: a | b, [(F.col("feed_kind") == k) & test for k, tests in kinds.items() for test in tests])
