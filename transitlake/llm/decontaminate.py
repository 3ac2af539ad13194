"""Benchmark decontamination: finds benchmark items in documents, also where
numbers, names or units were exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
MIN_LITERALS = 5
"""A window needs so many words that aren't placeholders to be known with other values."""

BROADCAST_WINDOWS = 1_000_000
"""Benchmark windows up to this number go to every task (12 bytes each); more are
joined by a shuffle."""

NUMBER, UNIT, NAME = "#", "%", "&"
# Units of measure and currency that follow a number.
UNITS = ("mm cm m km in ft yd mi miles mile metres meters metre meter feet foot inches inch mg g kg t lb lbs oz "
         "grams gram kilograms kilogram pounds pound tons ton ml l litres liters litre liter s min h hours hour "
         "minutes minute seconds second days day weeks week months month years year percent dollars dollar euros "
         "euro cents cent usd eur gbp kmh mph degrees degree celsius fahrenheit watts watt volts volt joules joule").split()


def has_words(text: Column) -> Column:
    """Whether :func:`plain_words` leaves anything of a text; it stops at the first letter or digit."""
    return text.rlike(r"[\p{L}\p{M}\p{N}]")


def plain_words(text: Column) -> Column:
    """Letters and digits of a text, each run of others as one space.  A point or comma
    between digits belongs to the number."""
    return F.trim(F.regexp_replace(text, r"(?:[^\p{L}\p{M}\p{N}.,]|[.,](?!(?<=\p{N}.)\p{N}))+", " "))


def template(plain: Column) -> Column:
    """``plain`` with typed placeholders: words with a digit, units behind a
    number, and capitalised words.  Patterns are tried at word starts only."""
    plain = F.regexp_replace(plain, r"(?<![^ ])[^ \p{N}]*+\p{N}[^ ]*+", NUMBER)
    units = F.regexp_replace(plain, rf"(?<=# )(?i:{'|'.join(sorted(UNITS, key=len, reverse=True))})(?![^ ])", UNIT)
    plain = F.when(F.contains(plain, F.lit(NUMBER)), units).otherwise(plain)
    return F.regexp_replace(plain, r"(?<![^ ])\p{Lu}[^ ]*+", NAME)


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, UNIT, NAME)


def _hashes(words: Column) -> Column:
    """One hash a word, so that a window is a hash of few numbers."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(hashes: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` words, by start."""
    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size)))


def _slots(plain: Column, words: Column, start: Column, size: Column) -> Column:
    """What stands in the placeholders of a window, in order."""
    return F.filter(F.transform(F.slice(words, start, size), lambda w, i: F.when(_is_slot(w), F.element_at(plain, start + i))),
                    lambda w: w.isNotNull())


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, item_id, n_windows, same_slots`` for every document that holds
    part of a benchmark item.

    Texts become templates, with placeholders for numbers, units and names.  A
    document holds an item if ``window_words`` words of the templates agree and the
    slots are consistent: equal values in the item stand for equal values in the
    document, and different for different.  ``same_slots`` tells whether all such
    windows have the item's very values; if not, it is a question with new parameters.
    An item with fewer words is one window.  Windows with fewer than MIN_LITERALS
    real words (or half of a shorter item's, three at least) are too common as
    templates: they count where the document has the very same words and values,
    in any case of letters.  So do all windows of an item that has a name in each of
    them, since a capital may only mark the start of a sentence.  An item of a single
    word is found in documents that say nothing else.  Null and empty texts hold
    nothing; repeated documents or items give one row a pair of ids; other columns are
    ignored; an empty table gives no rows.
    """
    item = benchmark.where(has_words(F.col("text"))).select("item_id", plain_words(F.col("text")).alias("p")).select(
        "item_id", F.split("p", " ").alias("item_plain"), F.split(template(F.col("p")), " ").alias("item_words")).withColumn(
        "size", F.least(F.size("item_words"), F.lit(window_words)))
    compared = lambda words: F.slice(words, F.col("item_start"), F.col("size"))
    literals = F.size(F.filter(compared("item_words"), lambda w: ~_is_slot(w)))
    enough = F.least(F.lit(MIN_LITERALS), F.greatest(F.ceil(F.col("size") / 2), F.lit(3)))
    starts = F.sequence(F.lit(1), F.size("item_words") - F.col("size") + 1)
    named = F.forall(starts, lambda i: F.array_contains(F.slice("item_words", i, F.col("size")), NAME))
    kinds = F.array_compact(F.array(F.when(literals >= enough, F.lit(False)), F.when((literals < enough) | F.col("named"), F.lit(True))))
    no_slots = F.array().cast("array<string>")
    wanted = (item.withColumn("named", named).withColumn("item_start", F.explode(starts)).withColumn("exact", F.explode(kinds))
              .select("item_id", "size", "exact",
                      F.xxhash64(_hashes(F.when(F.col("exact"), F.transform(compared("item_plain"), F.lower)).otherwise(compared("item_words")))).alias("window"),
                      F.when(F.col("exact"), no_slots).otherwise(
                          _slots(F.col("item_plain"), F.col("item_words"), F.col("item_start"), F.col("size"))).alias("item_slots")).distinct())
    keys = wanted.select("size", "exact", "window").distinct()
    sizes = [(r["size"], r["exact"]) for r in keys.select("size", "exact").distinct().orderBy("size", "exact").collect()]  # two for each size at most
    if not sizes:
        sizes = [(window_words, False)]
    small = keys.count() <= BROADCAST_WINDOWS

    texts = docs.select("doc_id", "text").where(has_words(F.col("text")))
    hashed = texts.select("doc_id", plain_words(F.col("text")).alias("p")).select("doc_id", *[_hashes(F.split(words, " ")).alias(name) for exact, name, words in (
        (False, "words", template(F.col("p"))), (True, "lowered", F.lower("p"))) if exact in {e for _, e in sizes}])

    def windows(size, exact):
        of = F.col("lowered" if exact else "words")
        whole = F.lit(True) if size > 1 else F.size(of) == 1
        return F.when(whole, F.struct(F.lit(size).alias("size"), F.lit(exact).alias("exact"), _windows(of, size).alias("windows")))

    # All sizes in one pass over the documents.
    found = hashed.select("doc_id", F.explode(F.array_compact(F.array(*[windows(*s) for s in sizes]))).alias("w")).select(
        "doc_id", "w.size", "w.exact", F.posexplode("w.windows").alias("start", "window"))
    hits = found.join(F.broadcast(keys) if small else keys, ["size", "exact", "window"])

    # Only now the documents that were hit are read for what their slots hold.
    by_doc = hits.groupBy("doc_id").agg(F.collect_set(F.struct("size", "exact", "window", (F.col("start") + 1).alias("start"))).alias("hits"))
    hit_texts = texts.join(by_doc, "doc_id").select("doc_id", "hits", plain_words(F.col("text")).alias("p")).select(
        "doc_id", "hits", F.split("p", " ").alias("plain"), F.split(template(F.col("p")), " ").alias("words"))
    filled = hit_texts.select("doc_id", F.explode(F.transform("hits", lambda h: F.struct(
        h["size"].alias("size"), h["exact"].alias("exact"), h["window"].alias("window"), h["start"].alias("start"),
        F.when(h["exact"], no_slots).otherwise(_slots(F.col("plain"), F.col("words"), h["start"], h["size"])).alias("slots")))).alias("h")).select("doc_id", "h.*")
    pairs = F.size(F.array_distinct(F.arrays_zip("slots", "item_slots")))
    return (filled.join(wanted, ["size", "exact", "window"])
            .where((pairs == F.size(F.array_distinct("slots"))) & (pairs == F.size(F.array_distinct("item_slots"))))
            .groupBy("doc_id", "item_id").agg(F.countDistinct("start").alias("n_windows"),
                                              F.min(F.col("slots") == F.col("item_slots")).alias("same_slots")))
