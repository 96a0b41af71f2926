"""Spelling variants: words of a corpus that are one edit apart, and the usual form of each.

Every word is cut into grams of two to four characters, one from each of its places. A gram is as
short as it may be while few words have it, so lists of words by gram stay short.
An edit can only affect grams that cover its place; the others are shared by both
spellings. How many grams an edit affects at most is known for each word, and so is how
many of its rarest grams must be looked up to meet every word within one edit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierline.llm.graph import saved, to_all_tasks
from tierline.llm.text import text_bytes

SHORTEST, LONGEST = 2, 4
# A gram that more places of words have than this is made longer.
FREQUENT = 1024
# Words shorter than this could lose all but one of their grams in an edit.
LEAST_CHARS = 5
LETTERS = "a-zÀ-ÿ"
# Different words that a task counts before it passes them on.
HELD_WORDS = 1 << 17


def word_counts(docs: DataFrame, least_chars: int, least_count: int) -> DataFrame:
    """word and n: how often all texts have it. Only A to Z are lower-cased."""
    word = re.compile(f"[{LETTERS}]{{{least_chars},}}")

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_bytes(batch["text"]):
                counts.update(word.findall(text.lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def grams(words: DataFrame) -> DataFrame:
    """word, n, `grams` from each place of the word and, for each of them, how many places of all words have it."""
    characters = F.split(F.concat(F.lit("^"), "word", F.lit("$")), "")
    longest = F.get(F.transform(F.array(characters), lambda c: F.transform(
        F.sequence(F.lit(1), F.size(c) - 1), lambda at: F.array_join(F.slice(c, at, F.lit(LONGEST)), "")
    )), F.lit(0))
    places = words.select("word", "n", F.posexplode(longest).alias("at", "gram"))
    # From short to long, the dictionary keeps frequent grams only as beginnings of longer ones.
    for size in range(SHORTEST, LONGEST):
        start = F.left("gram", F.lit(size))
        frequent = places.groupBy(start.alias("start")).agg(F.count("*").alias("places")).where(F.col("places") > FREQUENT)
        frequent = saved(frequent.select("start", F.lit(True).alias("frequent")))
        places = places.withColumn("start", start).join(to_all_tasks(frequent), "start", "left")
        places = places.withColumn("gram", F.when(F.col("frequent"), F.col("gram")).otherwise(F.col("start"))).drop("start", "frequent")
    lists = saved(places.groupBy("gram").agg(F.count("*").alias("places")))
    gram = F.struct("at", "gram", "places")
    cut = places.join(to_all_tasks(lists), "gram").groupBy("word", "n").agg(F.sort_array(F.collect_list(gram)).alias("cut"))
    return cut.select("word", "n", F.col("cut.gram").alias("grams"), F.col("cut.places").alias("places"))


def lookups(found: list[str], places: list[int]) -> list[int]:
    """The keys under which a word meets all words within one edit, from its grams in order of place.

    Of g grams, an edit affects a at most, so near words share g - a or more, and two or more
    of those are among the a + 2 rarest of each. A key is a pair of grams, whose list is much shorter than either's.
    """
    reach = [len(gram) for gram in found]
    affected = max(sum(size > at - start for start, size in enumerate(reach[max(0, at - LONGEST + 1) : at + 1], max(0, at - LONGEST + 1))) for at in range(len(reach)))
    if len(set(found)) < len(found):
        seen: Counter = Counter()
        for at, gram in enumerate(found):
            found[at] = gram + " " * seen[gram]
            seen[gram] += 1
    rarest = [xxh3_64_intdigest(gram) for _, gram in sorted(zip(places, found, strict=True))[: affected + 2]]
    return [(one * 3 + other) % (1 << 63) for one, other in combinations(rarest, 2)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each word with each word one edit away."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array(map(lookups, batch["grams"].to_pylist(), batch["places"].to_pylist()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], keys], ["word", "n", "keys"])

    keyed = saved(grams(words).mapInArrow(run, "word string, n long, keys array<long>")).select("word", "n", F.explode("keys").alias("key"))
    # Both sides are the same rows, so they are shuffled once.
    one, other = keyed.alias("one"), keyed.alias("other")
    word, near = F.col("one.word"), F.col("other.word")
    close = (word < near) & (F.abs(F.char_length(word) - F.char_length(near)) <= 1) & (F.levenshtein(word, near, 1) == 1)
    pairs = one.join(other, F.col("one.key") == F.col("other.key")).where(close)
    pairs = saved(pairs.select("one.word", "one.n", near.alias("near"), F.col("other.n").alias("near_n")).distinct())
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of `forms` (word, form) from each word ends.

    Each pass doubles the steps taken. A form is at least twice as frequent as its
    word, so chains are short and have no loops.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(step, "root", "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = 3) -> DataFrame:
    """The words in the texts of `docs` (text), and the usual form of those that look misspelt.

    Words are runs of letters (A to Z, lower-cased, and U+00C0 to U+00FF) of `least_chars` or more, which
    occur `least_count` times or more. Near words differ by one inserted, deleted or replaced character.

    Returns word, form (its most frequent near word, if at least twice as frequent; the first in code-point order
    of equals; else NULL), root (where forms lead in the end; the word itself without one), n, n_near and form_n.
    NULL and empty texts have no words; repeated rows count again. Further columns are ignored.
    """
    if least_chars < LEAST_CHARS:
        raise ValueError(f"words need {LEAST_CHARS} characters or more")
    words = saved(word_counts(docs, least_chars, least_count))
    best = F.struct(-F.col("near_n"), F.col("near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min_by("near", best).alias("form"), F.max("near_n").alias("form_n"))
    known = saved(words.join(near, "word", "left"))
    usual = F.col("form_n") >= 2 * F.col("n")
    roots = last_forms(known.where(usual).select("word", "form"))
    return known.join(roots, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"),
    )
