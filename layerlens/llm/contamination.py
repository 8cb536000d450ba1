"""Detection of benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerlens.llm.tables import keep

#: Marks of the words that fill a slot of a template: control characters, which texts don't hold.
NAME, NUMBER, UNIT, AFTER_MARKS = "\u0001", "\u0002", "\u0003", "\u0004"
#: The first mark that makes a slot: names are slots in one reading and words in the other.
READINGS = (NAME, NUMBER)
#: Words that count as units after a number.
UNITS = ("mm", "cm", "m", "km", "in", "ft", "feet", "inches", "miles", "mg", "g", "kg", "lb", "pounds", "ml", "l", "liters", "litres",
         "gallons", "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks", "months", "years", "meters", "metres",
         "grams", "tons", "mph", "dollars", "euros", "cents", "percent", "degrees")


def template_words(text: Column, units: Sequence[str] = UNITS) -> Column:
    """The words of a text in lower case; names, numbers and units have the mark of their type in front.

    Names are capitalised words inside a sentence; units stand right after a number.
    """
    named = F.lower(F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;]\s{1,2})\p{Lu}\p{Ll}\p{L}*", NAME + "$0"))
    joined = F.regexp_replace(named, r"(?<=\p{N})[.,](?=\p{N})", "")
    numbered = F.regexp_replace(joined, r"(?<!\p{L})\p{N}+", f" {NUMBER}$0 ")
    measured = F.regexp_replace(numbered, rf"(?<=[{NUMBER}\p{{N}}]\s{{1,4}})(?:{'|'.join(units)})(?![\p{{L}}\p{{N}}])", UNIT + "$0")
    plain = F.when(text.rlike(r"\p{N}"), measured).otherwise(named)
    return F.filter(F.split(plain, rf"[^\p{{L}}\p{{N}}{NAME}-{UNIT}]+", -1), lambda w: w != "")


def _is_slot(word: Column, first: Column | str = NAME) -> Column:
    return (word >= first) & (word < AFTER_MARKS)


def _windows(words: str, first: str, width: int) -> Column:
    """The hashes of all windows of ``width`` words, if only the marks from ``first`` on make a slot: with NUMBER, names are read as words."""
    word = lambda w: F.when(_is_slot(w, first), F.substring(w, 1, 1)).otherwise(F.ltrim(w, F.lit(NAME)))
    hashes = F.transform(words, lambda w: F.xxhash64(word(w)))
    window = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
    # A transform over an array of one array computes the words' hashes once for all windows.
    return F.when(F.size(words) >= width, F.flatten(F.transform(F.array(hashes), window))).otherwise(F.array().cast("array<bigint>"))


def _placed_windows(texts: DataFrame, key: str, widths: Sequence[int]) -> DataFrame:
    """(key, first, width, h, at, slots) for every window in both readings; slots holds the marked values in its slots, in order."""
    def placed(first: str, width: int) -> Column:
        slots = lambda i: F.filter(F.slice("words", i + 1, width), lambda w: _is_slot(w, first))
        return F.transform(_windows("words", first, width), lambda h, i: F.struct(
            F.lit(first).alias("first"), F.lit(width).alias("width"), h.alias("h"), i.alias("at"), slots(i).alias("slots")))

    # The windows are complete before they become rows: rows that still held all words would grow with the square of a text's length.
    return texts.select(key, F.inline(F.concat(*[placed(first, width) for width in widths for first in READINGS])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_share: float = 0.5, units: Sequence[str] = UNITS) -> DataFrame:
    """Pairs of a document and a benchmark item that the document repeats, word for word or with other values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Both are turned
    into templates: numbers, names and ``units`` become typed placeholders. A pair is returned if the document holds at least
    ``min_share`` of the item's windows of ``window`` template words. Windows count in runs, where document and item go on in
    parallel; in a run each value in the item's slots must always meet the same value in the document: so a question with
    new numbers counts, and a text of like form about other things doesn't.

    Names are told by their capitals, which a copy may have lost. So every window is also compared with names read as words: copies in
    lower or upper case, or with other spaces and line breaks, are found like the original.

    An item shorter than a window is one window, its whole template. An item of placeholders alone, such as a bare number,
    is found only with its own values.

    Returns doc_id, item_id, share, and changed (true if some slot holds another value). Null texts and texts without
    a word match nothing. Rows that repeat an id count as one. Either table may be empty.

    Every window of every document is hashed and meets the items' windows in a hash join; Spark broadcasts those only if
    they are small. Texts are read again only for documents that hold enough windows of an item; their ids are stored first, so that Spark knows
    how many there are.
    """
    words = template_words(F.col("text"), units).alias("words")
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = keep(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", words), "items")
    sizes = items.select(F.least(F.lit(window), F.size("words")).alias("width")).where("width > 0").distinct()
    widths = [r["width"] for r in sizes.collect()] or [window]
    theirs = keep(_placed_windows(items, "item_id", widths).join(items.select("item_id", F.least(F.lit(window), F.size("words")).alias("width")).distinct(), ["item_id", "width"])
                  .withColumnsRenamed({"at": "item_at", "slots": "item_slots"}), "item-windows")
    bare = F.min((F.size("item_slots") == F.col("width")) | (F.col("first") != NAME)).alias("bare")
    sizes = theirs.groupBy("item_id").agg(F.count_distinct("item_at").alias("windows"), bare)

    hashes = F.array_distinct(F.concat(*[_windows("words", first, w) for w in widths for first in READINGS]))
    seen = docs.select("doc_id", words).select("doc_id", F.explode(hashes).alias("h"))
    places = theirs.groupBy("h", "item_id").agg(F.count_distinct("item_at").alias("places"))
    met = (seen.join(places, "h").groupBy("doc_id", "item_id").agg(F.sum("places").alias("met"))
           .join(sizes, "item_id").where(F.col("met") / F.col("windows") >= min_share))
    candidates = keep(met.select("doc_id").distinct(), "candidates")

    texts = docs.join(candidates, "doc_id", "left_semi").select("doc_id", words)
    originals = F.array_distinct(F.transform("pairs", lambda v: v["item_slots"]))
    runs = (_placed_windows(texts, "doc_id", widths).drop("first", "width").join(theirs, "h")
            .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
            .agg(F.sort_array(F.collect_set("item_at")).alias("run"),
                 F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"))
            .where(F.size("pairs") == F.size(originals)))
    changed = F.exists("pairs", lambda v: v["item_slots"] != v["slots"])
    whole = (runs.join(sizes, "item_id").withColumn("changed", changed).where("NOT (bare AND changed)").groupBy("doc_id", "item_id", "windows")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_set("run")))).alias("met"),
                  F.max_by("changed", F.struct(F.size("run"), ~F.col("changed"))).alias("changed")))
    share = F.col("met") / F.col("windows")
    return whole.where(share >= min_share).select("doc_id", "item_id", share.alias("share"), "changed")
