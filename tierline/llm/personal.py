"""Personal data in texts: fixed forms, then identifiers known by the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their own. They are
the seeds of a bootstrap: the one or two words before them are patterns, and a pattern that
identifiers mostly follow makes other words with digits after it identifiers too. Those in turn
vouch for further patterns. The graph of patterns and what follows them is scored by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved

SPACE = r"\x20\x09-\x0D"
LOCAL = r"A-Za-z0-9._%+-"
# A match starts where a run of its characters does, or where the last match ended: other starts only repeat work.
# Possessive loops need no stack, however long the run.
FORMS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# A word with a digit: what may be an identifier without a form of its own.
NUMBERED = rf"(?:\G|(?<![^{SPACE}]))[^{SPACE}0-9]*+[0-9][^{SPACE}]*+"
LEAST_DIGITS = 5
# Characters before a match in which its pattern is looked for.
REACH = 80
# A pattern counts if this part of its uses is followed by identifiers, of which so many differ.
LEAST_CONFIDENCE, LEAST_IDENTIFIERS = 0.5, 3
ROUNDS = 4
# So many patterns (16 bytes each) are sent to all tasks at most; more are joined by a shuffle of counted words.
FEW_PATTERNS = 1 << 20
BLOCK = 256

SPAN = "struct<start: long, end: long, found: string, before: string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, though lambda functions in it use it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """The matches of `pattern`: start and end in code points, the match, and the text before it.

    Positions are running totals of the lengths of matches and the pieces between
    them, added up in blocks, so that the work stays near linear in the matches.
    """
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.char_length(x["before"])
        end = begin + F.char_length(x["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"), F.right(x["before"], F.lit(REACH)).alias("before"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span.cast(SPAN)).alias("spans"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["found"].alias("found"), s["before"].alias("before")
        ).cast(SPAN))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, found: F.struct(before.alias("before"), found.alias("found")),
    )
    blocks = let(F.filter(pairs, lambda x: x["found"].isNotNull()), lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
        lambda n: F.aggregate(F.slice(all_, n * BLOCK + 1, F.lit(BLOCK)), start, add),
    ))
    return F.when(text.rlike(pattern), F.aggregate(blocks, start, join, lambda state: state["spans"])).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of up to 19 digits is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: found.rlike(rf"^{IP_PART}(\.{IP_PART}){{3}}$"),
    "card": lambda found: F.when(F.char_length(digits(found)).between(13, 19), passes_luhn(digits(found))).otherwise(False),
    "phone": lambda found: F.char_length(digits(found)).between(9, 15),
}


def patterns(before: Column) -> Column:
    """Hashes of the last word, and of the last two, of the text before an identifier."""
    last = F.regexp_extract(before, rf"([^{SPACE}]+)[{SPACE}]*$", 1)
    two = F.regexp_extract(before, rf"([^{SPACE}]+[{SPACE}]+[^{SPACE}]+)[{SPACE}]*$", 1)
    found = F.filter(F.array(F.lower(last), F.regexp_replace(F.lower(two), f"[{SPACE}]+", " ")), lambda p: p != "")
    return F.transform(found, lambda p: F.xxhash64(p))


def scanned(docs: DataFrame) -> DataFrame:
    """row, doc_id, an array of spans for each form, and `others`: words with digits outside them."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def valid(kind: str) -> Column:
        return F.filter(located(F.col("text"), FORMS[kind]), lambda s: VALID[kind](s["found"])).alias(kind)

    formed = rows.select("row", "doc_id", *map(valid, FORMS), located(F.col("text"), NUMBERED).alias("others"))
    known = F.concat(*FORMS)
    free = let(known, lambda spans: F.filter("others", lambda o: (F.char_length(digits(o["found"])) >= LEAST_DIGITS)
                                             & ~F.exists(spans, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))))
    return formed.withColumn("others", free)


def pattern_uses(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often each `wanted` pattern is in all texts, whatever follows it."""
    words = F.split(F.lower(F.trim(F.regexp_replace("text", f"[{SPACE}]+", " "))), " ")
    both = let(words, lambda w: F.concat(
        F.transform(w, lambda one: F.xxhash64(one)),
        F.zip_with(w, F.slice(w, F.lit(2), F.size(w)), lambda one, two: F.xxhash64(F.concat(one, F.lit(" "), two))),
    ))
    used = docs.select(F.explode(both).alias("pattern"))
    if wanted.count() <= FEW_PATTERNS:
        return used.join(F.broadcast(wanted), "pattern").groupBy("pattern").agg(F.count("*").alias("uses"))
    return used.groupBy("pattern").agg(F.count("*").alias("uses")).join(wanted, "pattern")


def trusted_patterns(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The patterns that identifiers mostly follow, from the `scanned` spans of all texts."""
    spans = found.select(F.explode(F.concat(
        F.transform(F.concat(*FORMS), lambda s: F.struct(s["found"].alias("found"), s["before"].alias("before"), F.lit(True).alias("seed"))),
        F.transform("others", lambda s: F.struct(s["found"].alias("found"), s["before"].alias("before"), F.lit(False).alias("seed"))),
    )).alias("s"))
    edges = spans.select(F.explode(patterns(F.col("s.before"))).alias("pattern"), F.xxhash64("s.found").alias("identifier"), "s.seed")
    edges = saved(edges.groupBy("pattern", "identifier", "seed").agg(F.count("*").alias("n")))
    # Patterns that would not count even if all that follows them were identifiers need no scoring.
    able = edges.groupBy("pattern").agg(F.sum("n").alias("followed"), F.count("*").alias("differing"))
    able = saved(able.where(F.col("differing") >= LEAST_IDENTIFIERS))
    able = pattern_uses(docs, able.select("pattern")).join(able, "pattern").where(F.col("followed") >= LEAST_CONFIDENCE * F.col("uses"))
    edges = saved(edges.join(able.select("pattern", "uses"), "pattern"))

    def scored(edges: DataFrame, trust: Column) -> DataFrame:
        sums = edges.groupBy("pattern").agg((F.sum(F.col("n") * trust) / F.max("uses")).alias("confidence"), F.count_if(trust > 0).alias("differing"))
        return saved(sums.where((F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("differing") >= LEAST_IDENTIFIERS)).select("pattern", "confidence"))

    good = scored(edges, F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        learnt = edges.join(good, "pattern").groupBy("identifier").agg(F.max("confidence").alias("trust"))
        good = scored(edges.join(learnt, "identifier", "left"), F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))))
    return good.select("pattern")


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each row of `docs` (doc_id, text).

    Returns doc_id and one array of (start, end, found) each for email, ip, card, phone and learnt,
    sorted by start; positions are code points, the end exclusive. `learnt` holds words with five digits or
    more that follow a pattern which identifiers mostly follow, and that touch no other span.

    NULL and empty texts hold nothing. Repeated rows stay and rows without doc_id are searched
    too. Further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = saved(scanned(texts))
    others = found.select("row", F.explode("others").alias("s")).select("row", "s", F.explode(patterns(F.col("s.before"))).alias("pattern"))
    learnt = others.join(trusted_patterns(texts, found), "pattern").groupBy("row").agg(F.sort_array(F.collect_set("s")).alias("learnt"))
    short = lambda name: F.transform(name, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"))).alias(name)
    rows = found.drop("others").join(learnt, "row", "left").withColumn("learnt", F.coalesce("learnt", F.array().cast(f"array<{SPAN}>")))
    return rows.select("doc_id", *map(short, [*FORMS, "learnt"]))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, counts by form, a digest of the formed spans, and all spans as text.

    Spans are kind:start:end, by kind and then start. Odd rows are treated as in `personal_data`.
    """
    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    def listed(kinds: list[str]) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in [*FORMS, "learnt"]]
    return personal_data(docs).select(
        "doc_id", *counts, F.sha2(listed([*FORMS]), 256).alias("base_sha256"), listed([*FORMS, "learnt"]).alias("spans")
    )
