"""Quality rules: fixed limits, then robust multivariate outliers by language and source.

Each document gets a vector of five transformed statistics. For every group of
documents, a minimum-covariance-determinant estimate (mean and covariance of the three
quarters of the documents that lie closest together) is found by concentration steps,
each a pass over all vectors. Documents far from their group by Mahalanobis distance
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved, to_all_tasks
from tierline.llm.text import text_bytes, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"'(),-./:;=?@[\\]^_`{}~+"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
SIZE = 5
# Words of average text that are added to each document, so that short ones don't stand out by chance.
ADDED_WORDS = 100
# Spread of each statistic that is never taken as unusual: variances are raised by its square.
LEAST_SPREAD = 0.08
# Part of a group that its estimate rests on, and the chi-square value (5 degrees of freedom) below which as much lies.
CORE, CORE_CHI2 = 0.75, 6.626
STEPS = 4
# A source needs this many documents for an estimate of its own; smaller ones are judged with the rest of their language.
LEAST_ROWS = 200
# Squared distance (chi-square with 5 degrees of freedom) that one normal vector in ten thousand exceeds.
CUTOFF = 25.7


def measures(text: bytes) -> tuple[int, ...]:
    """The values of COUNTS for one text."""
    words = text.split()
    joined = b"".join(words)
    chars = len(joined) - np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80)
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda kinds: len(text) - len(text.translate(None, kinds))
    return (
        len(words), chars, count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), count(MARKS), count(CAPITALS),
    )


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of WINDOW words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = window_hashes(word_hashes(words), WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edges, found, 1)
    np.add.at(edges, found + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measured(docs: DataFrame) -> DataFrame:
    """Each row of `docs` in a column `row`, with COUNTS, the statistics `x` and its language and source."""
    from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measures(text) for text in text_bytes(batch["bytes"])], np.int64).reshape(-1, len(COUNTS))
            columns = [batch[c] for c in ("row", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, found.T)], ["row", "lang", "source", *COUNTS])

    text = lambda name: (F.col(name).cast("string") if name in docs.columns else F.lit(None).cast("string")).alias(name)
    rows = docs.select(F.struct("*").alias("row"), text("lang"), text("source"), F.col("text").cast("binary").alias("bytes"))
    schema = StructType(rows.schema.fields[:3])
    for name in COUNTS:
        schema.add(name, LongType())
    words = F.col("n_words") + ADDED_WORDS
    share = lambda name: F.sqrt(F.col(name) / words)
    x = F.array(
        F.log((F.col("word_chars") + 5 * ADDED_WORDS) / words),
        share("n_symbols"), share("n_marks"), share("n_capitals"), share("n_repeat_words"),
    )
    return rows.mapInArrow(run, schema).withColumn("x", x.cast(ArrayType(DoubleType())))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def _pair_key() -> Column:
    return F.to_json(F.struct("lang", "source"))


def _lang_key() -> Column:
    return F.to_json(F.struct("lang"))


def with_group(rows: DataFrame, large: DataFrame) -> DataFrame:
    """`rows` with `group`: their source, else their language, else all, whichever is among the `large`."""
    pair, lang = (to_all_tasks(large.select(F.col("key").alias(c), F.col("key").alias(f"has_{c}"))) for c in ("pair", "lang_only"))
    return (
        rows.withColumns({"pair": _pair_key(), "lang_only": _lang_key()})
        .join(pair, "pair", "left")
        .join(lang, "lang_only", "left")
        .withColumn("group", F.coalesce("has_pair", "has_lang_only", F.lit("all")))
        .drop("pair", "lang_only", "has_pair", "has_lang_only")
    )


def distance2() -> Column:
    """Squared Mahalanobis distance of `x` from `mean` by the inverse covariance `inverse`."""
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(SIZE)]
    return sum(
        (off[i] * off[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i in range(SIZE) for j in range(i, SIZE)),
        F.lit(0.0),
    )


def _estimates(frames: Iterator) -> Iterator:
    """Mean and inverse covariance from the sums of each group."""
    for frame in frames:
        means, inverses = [], []
        for n, sums, products in zip(frame.n, frame.sums, frame.products, strict=True):
            mean = np.array(sums) / n
            covariance = np.array(products).reshape(SIZE, SIZE) / n - np.outer(mean, mean)
            means.append(mean)
            inverses.append(np.linalg.inv(covariance + np.eye(SIZE) * LEAST_SPREAD**2).ravel())
        yield frame[["group"]].assign(mean=means, inverse=inverses)


def estimates(rows: DataFrame) -> DataFrame:
    """(group, mean, inverse, scale) for each `group` of `rows` (group, x)."""
    spread = rows.groupBy("group").agg(
        *(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(SIZE))
    )
    width = lambda i: (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
    fit = spread.select(
        "group",
        F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("mean"),
        F.array(
            *(1 / (width(i) ** 2 + LEAST_SPREAD**2) if i == j else F.lit(0.0) for i in range(SIZE) for j in range(SIZE))
        ).alias("inverse"),
    )
    for step in range(STEPS + 1):
        fit = saved(fit)
        far = rows.join(to_all_tasks(fit), "group").select("group", "x", distance2().alias("d"))
        edge = saved(far.groupBy("group").agg(F.percentile_approx("d", CORE, 1000).alias("edge")))
        if step == STEPS:
            return saved(fit.join(edge, "group").select("group", "mean", "inverse", F.greatest(F.col("edge") / CORE_CHI2, F.lit(1.0)).alias("scale")))
        core = far.join(to_all_tasks(edge), "group").where("d <= edge")
        sums = core.groupBy("group").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(F.col("x")[i]) for i in range(SIZE))).alias("sums"),
            F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(SIZE) for j in range(SIZE))).alias("products"),
        )
        fit = sums.mapInPandas(_estimates, "group string, mean array<double>, inverse array<double>")
    raise AssertionError


def fitted(stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups large enough for an estimate of their own, and the estimates, from `stats` (lang, source, x)."""
    counts = saved(stats.groupBy(_pair_key().alias("key"), _lang_key().alias("lang_only")).agg(F.count("*").alias("n")))
    languages = counts.groupBy(F.col("lang_only").alias("key")).agg(F.sum("n").alias("n"))
    large = counts.select("key", "n").unionByName(languages).where(F.col("n") >= LEAST_ROWS)
    large = saved(large.groupBy("key").agg(F.max("n").alias("n")).select("key"))
    return large, estimates(with_group(stats, large).select("group", "x"))


def judged(rows: DataFrame, fit: tuple[DataFrame, DataFrame], cutoff: float) -> DataFrame:
    """`rows` of `measured` with base_failed, distance2 and kept."""
    large, groups = fit
    return (
        with_group(rows, large)
        .join(to_all_tasks(groups), "group", "left")
        .withColumns({"base_failed": base_failed(), "distance2": distance2() / F.col("scale")})
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance2") <= cutoff, F.lit(True)))
        .drop("group", "mean", "inverse", "scale", "x")
    )


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Counts and verdict of every row of `docs` (doc_id, text, lang, source).

    base_failed: fewer than 10 words, or over a fifth of them in repeated windows of
    five. kept: not base_failed, and the squared distance from the row's group is at
    most `cutoff`. NULL and empty texts have no words and fail; a NULL language or source
    is a value like any other. Further columns are ignored.
    """
    stats = measured(docs.select("doc_id", "text", "lang", "source"))
    stats = saved(stats.select("row.doc_id", "lang", "source", *COUNTS, "x"))
    return judged(stats, fitted(stats), cutoff).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance2")


def keep_good(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of `docs` that `quality_verdicts` keeps, with all their columns.

    The texts are measured twice, once for the estimates and once for the verdicts, so
    that they never need to be stored or shuffled.
    """
    rows = measured(docs)
    fit = fitted(saved(rows.select("lang", "source", "x")))
    return judged(rows, fit, cutoff).where("kept").select("row.*")
