"""Personal data in texts: fixed formats, and identifiers found by their context.

Four kinds have a fixed format: e-mail and IPv4 addresses, payment cards (16 to 19 digits
with a valid check digit) and international phone numbers.  Their matches, and keys of 32 or
more hexadecimal digits, are the seeds of a bootstrapped search.  A pattern is what stands
beside an identifier: the two words on its left or the word on its right.

* A pattern is promising when it holds several different identifiers and at least half of
  the words it holds are known ones.
* A word that promising patterns hold in less than half of its places is an ordinary word.
  A promising pattern counts when at most a fifth of what it holds are ordinary words.
* Every other word that such a pattern holds is an identifier, whatever its form.  All its
  places are reported as kind ``context``, and support new patterns in the next round.

The search ends when no pattern becomes promising any more.  What it keeps between rounds are
the places of known identifiers and of words in promising patterns, at most twice as many.

Positions are code points, ends exclusive.  Defined results for odd rows: a null text is
an empty one and has no spans; repeated rows are reported each by itself; an empty table
gives an empty result; further columns are ignored; the noncharacters U+FDD0 to U+FDE0 read
as U+FFFD in the values of kind ``context``.  Texts are read whole; the time for a
text is in proportion to its length, as no expression restarts inside a run of characters
that it has already rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read_table, staged

KINDS = ["email", "ip", "card", "phone"]
CONTEXT = "context"

#: What a text must contain for the kind's expression to be worth running.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Possessive forms, each starting at the beginning of a run or at the last match's end.
EXPRESSIONS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Stand-ins for the characters of fixed formats: neither digits nor white space, one for one.
PLAIN = "0123456789@.+-() "
MARKS = "".join(chr(0xFDD0 + k) for k in range(len(PLAIN)))
WORD = r"\S++"

#: A word that starts the search: one with marks of a fixed format, or a long key.
SEED = f"[{MARKS[0]}-{MARKS[-1]}]|[0-9a-fA-F]{{32}}"

MIN_SEEDS = 3
#: Share of known identifiers in what a promising pattern holds.
MIN_KNOWN = 0.5
#: Share of words other than ordinary ones in what a good pattern holds.
MIN_SCORE = 0.8
#: Share of a word's places that promising patterns hold, from which it is not ordinary.
MIN_HELD = 0.5


def passes_check_digit(digits: Column) -> Column:
    """Luhn's rule on a string of digits."""
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 0, d.try_cast("int")).otherwise(
                d.try_cast("int") * 2 - F.when(d.try_cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return total % 10 == 0


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's expression is one of that kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"\A{BYTE_PART}(?:\.{BYTE_PART}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_check_digit(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


SPANS = "array<struct<start:int,end:int,value:string>>"


def spans_of(text: Column, expression: str, valid=lambda found: F.lit(True)) -> Column:
    """Start, end and value of the leftmost non-overlapping matches."""
    found = F.regexp_extract_all(text, F.lit(f"({expression})"), F.lit(1))
    gaps = F.split(text, expression, -1)
    parts = F.transform(found, lambda value, i: F.struct(
        value.alias("value"), F.length(F.get(gaps, i)).alias("gap")))

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["gap"]
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            valid(part["value"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
                       add, lambda acc: acc["spans"])


def may_hold(text: Column, kind: str) -> Column:
    """Whether the text has the kind's typical characters."""
    hint = text.rlike("[0-9]") if kind != "email" else text.contains("@")
    return hint & text.contains(HINTS[kind]) if HINTS[kind] else hint


def fixed_format_spans(text: Column, kind: str) -> Column:
    """The kind's spans; texts without the kind's typical characters are passed over."""
    return F.when(may_hold(text, kind), spans_of(text, EXPRESSIONS[kind], lambda found: is_valid(kind, found))).otherwise(
        F.array().cast(SPANS))


def mark_fixed_formats(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with each identifier of a fixed format in ``text`` made one word of marks.

    Every character keeps its position.
    """
    docs = docs.withColumn(text, F.translate(text, MARKS, "\ufffd" * len(MARKS)))
    for kind in KINDS:
        found = F.transform(
            F.regexp_extract_all(text, F.lit(f"({EXPRESSIONS[kind]})"), F.lit(1)),
            lambda value: F.when(is_valid(kind, value), F.translate(value, PLAIN, MARKS)).otherwise(value))
        joined = F.zip_with(F.split(text, EXPRESSIONS[kind], -1), found,
                            lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        docs = docs.withColumn(text, F.when(may_hold(F.col(text), kind), F.array_join(joined, "")).otherwise(F.col(text)))
    return docs


def words_in_context(texts: DataFrame) -> DataFrame:
    """Every word of the column ``marked``: its number ``at``, hash ``identifier`` and patterns."""
    words = texts.select("doc_id", "text_key", F.regexp_extract_all(F.lower("marked"), F.lit(WORD), F.lit(0)).alias("w"))
    none = F.array(F.lit(""))
    placed = words.select("doc_id", "text_key", F.posexplode(F.arrays_zip(
        F.concat(none, none, "w").alias("before"), F.concat(none, "w").alias("left"), F.col("w").alias("word"),
        F.slice("w", 2, F.size("w")).alias("right"))).alias("at", "c")).where(F.col("c.word").isNotNull())
    left = F.when(F.col("c.left") != "", F.xxhash64(F.lit("left"), "c.before", "c.left"))
    right = F.when(F.col("c.right").isNotNull(), F.xxhash64(F.lit("right"), "c.right"))
    return placed.select("doc_id", "text_key", "at", F.col("c.word").alias("word"),
                         F.xxhash64("c.word").alias("identifier"), F.array(left, right).alias("patterns"))


def held_by(words: DataFrame, patterns: DataFrame) -> DataFrame:
    """The places of ``words`` that ``patterns`` hold, once for each pattern."""
    return words.select("doc_id", "text_key", "at", "identifier", F.explode("patterns").alias("pattern")).join(
        patterns.select("pattern"), "pattern", "left_semi")


def find_by_context(texts: DataFrame, min_seeds: int = MIN_SEEDS, min_score: float = MIN_SCORE) -> DataFrame:
    """The places (``doc_id``, ``text_key``, ``at``) of identifiers without a fixed format."""
    def kept(df: DataFrame) -> DataFrame:
        return staged(df, "personal_data")

    words = words_in_context(texts)
    known = kept(words_in_context(texts.where(F.col("marked").rlike(SEED))).where(F.col("word").rlike(SEED)).select(
        "doc_id", "text_key", "at", "identifier", "patterns", F.col("word").rlike(f"[{MARKS[0]}-{MARKS[-1]}]").alias("fixed")))
    counted = kept(known.limit(0).select(F.lit(0).cast("long").alias("pattern"), F.lit(0).cast("long").alias("total")))
    promising, places = counted, counted.toDF("identifier", "places")
    held = kept(held_by(known.limit(0), counted))
    named = known.limit(0).select("identifier")
    while True:
        support = kept(known.select("identifier", F.explode("patterns").alias("pattern")).where("pattern IS NOT NULL")
                       .groupBy("pattern", "identifier").count().groupBy("pattern")
                       .agg(F.count("*").alias("identifiers"), F.sum("count").alias("known"))
                       .where(F.col("identifiers") >= min_seeds))
        uncounted = kept(support.join(counted, "pattern", "left_anti").select("pattern"))
        if not uncounted.isEmpty():
            counted = kept(counted.union(held_by(words, uncounted).groupBy("pattern").agg(F.count("*").alias("total"))))
        new = kept(support.join(counted, "pattern").where(F.col("known") >= MIN_KNOWN * F.col("total"))
                   .select("pattern", "total").join(promising, "pattern", "left_anti"))
        if new.isEmpty():
            break
        promising = kept(promising.union(new))
        held = kept(held.union(held_by(words, new)))
        unplaced = held.select("identifier").distinct().join(places, "identifier", "left_anti")
        places = kept(places.union(words.select("identifier").join(kept(unplaced), "identifier", "left_semi")
                                   .groupBy("identifier").agg(F.count("*").alias("places"))))
        ordinary = kept(held.select("identifier", "doc_id", "text_key", "at").distinct().groupBy("identifier").count()
                        .join(places, "identifier").where(F.col("count") < MIN_HELD * F.col("places"))
                        .join(known, "identifier", "left_anti").select("identifier"))
        against = held.join(ordinary, "identifier", "left_semi").groupBy("pattern").agg(F.count("*").alias("against"))
        good = promising.join(against, "pattern", "left").where(
            F.coalesce("against", F.lit(0)) <= (1 - min_score) * F.col("total") + 1e-9)
        named = kept(held.join(good, "pattern", "left_semi").select("identifier").distinct()
                     .join(ordinary, "identifier", "left_anti"))
        found = kept(named.join(known, "identifier", "left_anti"))
        if found.isEmpty():
            break
        known = kept(known.union(words.join(found, "identifier", "left_semi").select(
            "doc_id", "text_key", "at", "identifier", "patterns", F.lit(False))))
    return known.where(~F.col("fixed")).join(named, "identifier", "left_semi").select("doc_id", "text_key", "at").distinct()


def word_spans(pieces: Column, numbers: Column) -> Column:
    """Spans of the words with these ascending ``numbers``; a piece is a word and the space before it."""
    def plain(k: Column) -> Column:
        return F.translate(F.coalesce(F.regexp_extract(F.get(pieces, k), WORD, 0), F.lit("")), MARKS, PLAIN)

    def add(acc: Column, k: Column) -> Column:
        end = acc["at"] + F.length(F.array_join(F.slice(pieces, acc["next"] + 1, k + 1 - acc["next"]), ""))
        span = F.struct((end - F.length(plain(k))).alias("start"), end.alias("end"), plain(k).alias("value"))
        return F.struct(end.alias("at"), (k + 1).alias("next"), F.concat(acc["spans"], F.array(span)).cast(SPANS).alias("spans"))

    return F.aggregate(numbers, F.struct(F.lit(0).alias("at"), F.lit(0).alias("next"), F.array().cast(SPANS).alias("spans")),
                       add, lambda acc: acc["spans"])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_score: float = MIN_SCORE) -> DataFrame:
    """One row per document: its id and, per kind, an array of spans.

    The columns ``email``, ``ip``, ``card``, ``phone`` and ``context`` hold structs with
    start, end and value.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    located = staged(mark_fixed_formats(docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(whole).alias("text_key"),
        *[fixed_format_spans(whole, kind).alias(kind) for kind in KINDS], whole.alias("marked")), "marked"), "personal_data")
    # Once written, the places have a known size; while they are few, the texts stay where they are.
    found = staged(find_by_context(located, min_score=min_score)
                   .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
                   .agg(F.array_sort(F.collect_list("at")).alias("numbers")), "personal_data")
    pieces = F.when(F.col("numbers").isNotNull(), F.regexp_extract_all("marked", F.lit(r"\s*+\S++"), F.lit(0)))
    return (located.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                         & (F.col("text_key") == F.col("found_key")), "left")
            .select("doc_id", *KINDS, "numbers", pieces.alias("pieces"))
            .select("doc_id", *KINDS, F.coalesce(word_spans(F.col("pieces"), F.col("numbers")),
                                                 F.array().cast(SPANS)).alias(CONTEXT)))


def listed_spans(kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.array_join(F.concat(*map(listed, kinds)), ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of personal data in every landed document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed_spans(KINDS), 256).alias("base_sha256"),
        listed_spans([*KINDS, CONTEXT]).alias("spans"))
