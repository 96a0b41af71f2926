"""How many of the near-duplicates that are known beforehand the search finds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved
from tierline.llm.near_duplicates import near_duplicates

SHINGLE_WORDS = 5


def sequences(text: Column) -> Column:
    """The distinct runs of SHINGLE_WORDS words in a text whose words stand one space apart."""

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
        found = F.array_distinct(F.transform(starts, lambda start: F.array_join(F.slice(words, start, SHINGLE_WORDS), " ")))
        return F.when(F.size(words) >= SHINGLE_WORDS, found)

    # As the only element of a list, the words are split once, not again for each run.
    return F.transform(F.array(F.split(text, " ")), runs)[0]


def near_duplicate_recall(docs: DataFrame, percent: int = 80, band: int = 5) -> DataFrame:
    """The share of known near-duplicates that `near_duplicates` puts in one group, by their similarity.

    `docs` has doc_id (unique), text and edited_from, the doc_id of the text that a row was made from.
    The search sees all texts, but not edited_from. Words are runs of letters and digits, in lower case.
    A row and its original are a known pair if they share at least `percent` of their runs of five words.
    That is computed by comparing the words themselves, apart from the search's hashes.

    Returns similarity_from (the lower end of a band of `band` percent; the last one includes 100),
    planted_pairs, found_pairs and recall for each band with a pair. NULL texts, those of fewer than
    five words and originals that `docs` lacks make no pair.
    """
    words = F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{Nd}]+", " "))
    texts = docs.select(F.col("doc_id").cast("long"), words.alias("text"))
    groups = near_duplicates(texts, percent, SHINGLE_WORDS).select("doc_id", "component_id")

    pairs = docs.where("edited_from <> doc_id").select(F.least("doc_id", "edited_from").alias("a"), F.greatest("doc_id", "edited_from").alias("b"))
    ends = pairs.distinct().select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    sides = ends.join(texts.where("text IS NOT NULL"), "doc_id").join(groups, "doc_id")
    both = sides.groupBy("a", "b").agg(F.collect_list(F.struct("component_id", "text")).alias("ends")).where(F.size("ends") == 2)

    one, other = F.get("ends", 0), F.get("ends", 1)
    sets = both.select((one["component_id"] == other["component_id"]).alias("found"), sequences(one["text"]).alias("x"), sequences(other["text"]).alias("y"))
    # Stored, as the filter below would otherwise cut and compare the texts a second time.
    sizes = saved(sets.select("found", F.size(F.array_intersect("x", "y")).alias("common"), (F.size("x") + F.size("y")).alias("total")))
    similar = sizes.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
    reached = F.floor(F.col("common") * 100 / ((F.col("total") - F.col("common")) * band)) * band
    bands = similar.groupBy(F.least(reached, F.lit(100 - band)).cast("int").alias("similarity_from"))
    counts = bands.agg(F.count("*").alias("planted_pairs"), F.count_if("found").alias("found_pairs"))
    return counts.withColumn("recall", F.col("found_pairs") / F.col("planted_pairs"))
