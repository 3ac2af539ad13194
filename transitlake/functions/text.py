"""Text normalisation for alert texts.

Spark has no Unicode normalisation function, so the per-string step runs as
an Arrow-batched pandas UDF (vectorised transfer, one small helper per
value).  Tokenising and everything after it stay in built-in expressions.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

_WS = re.compile(r"\s+")
# Token: a maximal run of Unicode letters or decimal digits (Java regex).
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_value(s: str | None, strip_accents: bool = False) -> str | None:
    """NFKC, lower case, white-space runs (no-break spaces included) to one
    space; optionally drop accents (decompose, remove combining marks)."""
    if s is None:
        return None
    t = unicodedata.normalize("NFKC", s).lower()
    t = _WS.sub(" ", t)
    if strip_accents:
        t = "".join(ch for ch in unicodedata.normalize("NFD", t) if not unicodedata.combining(ch))
        t = unicodedata.normalize("NFC", t)
    return t


@lru_cache(maxsize=2)
def _udf(strip_accents: bool):
    def run(s: pd.Series) -> pd.Series:
        return s.map(lambda v: normalize_value(v, strip_accents), na_action="ignore")

    return pandas_udf(run, "string")


def normalize(col, strip_accents: bool = False) -> Column:
    """Normalised text (see :func:`normalize_value`), NULL stays NULL.

    A Python UDF cannot run inside a higher-order function, so select this
    into a column before tokenising it with :func:`tokens`/:func:`shingles`.
    """
    from pyspark.sql import SparkSession

    from transitlake.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    c = F.col(col) if isinstance(col, str) else col
    return _udf(strip_accents)(c)


def tokens(col) -> Column:
    """Tokens of a normalised text (empty array for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def shingles(tok: Column, n: int = 3) -> Column:
    """Distinct n-token shingles (the whole token list when shorter)."""
    k = F.size(tok)
    grams = F.transform(F.sequence(F.lit(0), k - n),
                        lambda i: F.array_join(F.slice(tok, i + 1, n), " "))
    return F.array_distinct(F.when(k >= n, grams).otherwise(F.array(F.array_join(tok, " "))))
