"""Language-model scores of documents by context-tree weighting over bytes.

A byte is eight binary decisions, and each has a context tree of the bytes before it. The
model mixes the Krichevsky-Trofimov estimates of all depths, weighted by how well each
predicted the training text; its log probability is the text's code length. Every context of
the training text counts. Contexts that share their last bytes are one branch of the tree, and
branches are fitted in different tasks. A plain word model stands beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved
from tierline.llm.text import MULTIPLIER, text_bytes, word_hashes

# Bytes of context, and how many of them, the last ones, name a branch: a branch has at most 256 ** 2 whole contexts.
DEPTH, BRANCH = 5, 3
# Runs of bytes in a task that fits branches, on average.
TASK_RUNS = 100_000
# The most frequent words and runs of bytes, whose scores every task gets; others are joined.
FREQUENT_WORDS, FREQUENT_RUNS = 1 << 18, 1 << 21
WORD, GRAM = 0, 1
END = np.int64(-1)


def held_out() -> Column:
    """Which rows are not learnt from: a seventh, by doc_id. Rows without one are learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def hashed_words(text: bytes) -> np.ndarray:
    """The hashes of a lower-cased text's words and its end."""
    return np.append(word_hashes(text.split()).view(np.int64), END)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, each with an end byte 0, the DEPTH bytes before it and itself as one
    number; and where each text starts among them. Zeros stand before a text."""
    pad = b"\0" * DEPTH
    data = np.frombuffer(pad + pad.join(texts) + b"\0", np.uint8).astype(np.int64)
    codes = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back : len(data) - back] << (8 * back)
    sizes = np.array([len(text) for text in texts])
    starts = np.concatenate([[0], np.cumsum(sizes + DEPTH)[:-1]])
    wanted = np.ones(len(codes), bool)
    for gap in range(1, DEPTH):
        between = starts[:-1] + sizes[:-1] + gap
        wanted[between] = False
    return codes[wanted], np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])


def pieces(texts: list[bytes], most: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts in runs of about `most` bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def counted(docs: DataFrame) -> DataFrame:
    """(kind, key, n, uses): how often each word and each run of DEPTH + 1 bytes is in the texts that are learnt from, and in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower = [text.lower() for text in text_bytes(batch["text"])]
            out = batch["held_out"].to_pylist()
            for learnt in (True, False):
                for texts in pieces([text for text, held in zip(lower, out, strict=True) if held != learnt], 16_000_000):
                    words = np.concatenate([hashed_words(text) for text in texts])
                    codes = np.concatenate([grams(part)[0] for part in pieces(texts)])
                    for kind, values in ((WORD, words), (GRAM, codes)):
                        keys, n = np.unique(values, return_counts=True)
                        columns = [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n * learnt), pa.array(n)]
                        yield pa.RecordBatch.from_arrays(columns, ["kind", "key", "n", "uses"])

    counts = docs.select("held_out", "text").mapInArrow(run, "kind int, key long, n long, uses long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series at x + 6."""
    far = x + 6
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (far - 0.5) * np.log(far) - far + 0.5 * np.log(2 * np.pi) + 1 / (12 * far) - 1 / (360 * far**3) + 1 / (1260 * far**5) - shift


def decisions(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the last bytes, from the highest: the whole context with the bits before it as one number, and the bit."""
    context, last = codes & ~255, codes & 255
    for level in range(8):
        yield context | (1 << level) | (last >> (8 - level)), (last >> (7 - level)) & 1


def at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions after the last `depth` bytes of their contexts."""
    return keys & ((1 << 8 * (depth + 1)) - 1)


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sum of each array of values by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimator gives the outcomes of each decision."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1)


class Tree:
    """Nodes of the context trees by depth: their decisions, estimates, and weights against longer contexts."""

    def __init__(self) -> None:
        self.levels: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def fit(self, depths: range, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Adds the nodes of `depths`, from the deepest up, with the counts of both outcomes.

        `below` is the log probability by the nodes below the deepest, if there are any. Returns the keys,
        counts and log probabilities of the last depth.
        """
        for depth in depths:
            if depth != depths[0]:
                keys, zeros, ones, below = summed(at_depth(keys, depth), zeros, ones, total)
            own = evidence(zeros, ones)
            total = own if below is None else np.logaddexp(own, below) - np.log(2)
            stop = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - total)
            self.levels[depth] = keys, (ones + 0.5) / (zeros + ones + 1), stop
        return keys, zeros, ones, total

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each code after the bytes before it.

        Weight for contexts that are longer than any known one stays with the longest known.
        """
        out = np.zeros(len(codes))
        for keys, bits in decisions(codes):
            mixed, left, last = np.zeros(len(codes)), np.ones(len(codes)), np.full(len(codes), 0.5)
            for depth in range(DEPTH + 1):
                nodes, estimates, stops = self.levels[depth]
                wanted = at_depth(keys, depth)
                at = np.minimum(np.searchsorted(nodes, wanted), max(len(nodes) - 1, 0))
                known = np.flatnonzero(nodes[at] == wanted) if len(nodes) else np.empty(0, int)
                at = at[known]
                mixed[known] += left[known] * stops[at] * estimates[at]
                left[known] *= 1 - stops[at]
                last[known] = estimates[at]
            one = mixed + left * last
            out += np.log10(np.where(bits, one, 1 - one))
        return out


def fit_branches(codes: np.ndarray, n: np.ndarray) -> tuple[Tree, tuple[np.ndarray, ...]]:
    """The nodes from depth BRANCH down for whole branches, from their runs of bytes and how often each was learnt."""
    learnt, tree = n > 0, Tree()
    parts = [(keys, n[learnt] * (1 - bits), n[learnt] * bits) for keys, bits in decisions(codes[learnt])]
    keys, zeros, ones = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    return tree, tree.fit(range(DEPTH, BRANCH - 1, -1), keys, zeros.astype(np.float64), ones.astype(np.float64))


def run_scores(counts: DataFrame) -> DataFrame:
    """key, uses and score of each run of bytes in `counts` (key, n, uses): log10 probability of its last byte after the others."""
    branch = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * BRANCH) - 1))
    tasks = 1 + counts.count() // TASK_RUNS
    placed = saved(counts.select("key", "n", "uses", F.pmod(F.xxhash64(branch), F.lit(tasks)).alias("task")))

    def totals(table: pa.Table) -> pa.Table:
        keys, *values = fit_branches(table["key"].to_numpy(), table["n"].to_numpy())[1]
        return pa.table(dict(zip(("key", "zeros", "ones", "below"), summed(at_depth(keys, BRANCH - 1), *values), strict=True)))

    # The trunk has at most 256 ** 2 contexts, however much text there is.
    trunk = placed.groupBy("task").applyInArrow(totals, "key long, zeros double, ones double, below double")
    sums = trunk.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).orderBy("key").toArrow()
    top = Tree()
    top.fit(range(BRANCH - 1, -1, -1), *(sums[c].to_numpy() for c in ("key", "zeros", "ones", "below")))
    shared = counts.sparkSession.sparkContext.broadcast(top.levels)

    def scores(table: pa.Table) -> pa.Table:
        codes = table["key"].to_numpy()
        tree, _ = fit_branches(codes, table["n"].to_numpy())
        tree.levels |= shared.value
        return pa.table({"key": table["key"], "uses": table["uses"], "score": tree.score(codes)})

    return placed.groupBy("task").applyInArrow(scores, "key long, uses long, score double")


class Table:
    """Scores of the `most` rows of `scores` (key, uses, score) with most uses.

    A slot for each hash of a key holds the place of the most used key with it. Others are
    found by binary search, which takes longer.
    """

    def __init__(self, scores: DataFrame, most: int):
        found = scores.orderBy(F.desc("uses"), "key").limit(most).toArrow()
        order = np.argsort(found["key"].to_numpy())
        self.keys, self.scores = found["key"].to_numpy()[order], found["score"].to_numpy()[order]
        places = np.empty(len(order), np.int32)
        places[order] = np.arange(len(order))
        self.bits = max(1, len(order)).bit_length() + 1
        self.places = np.zeros(1 << self.bits, np.int32)
        self.places[self.slots(self.keys[places[::-1]])] = places[::-1]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * MULTIPLIER) >> np.uint64(64 - self.bits)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys are in the table, and their scores, 0 for others."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = self.places[self.slots(keys)]
        found = self.keys[at] == keys
        rest = np.flatnonzero(~found)
        at[rest] = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
        found[rest] = self.keys[at[rest]] == keys[rest]
        return found, np.where(found, self.scores[at], 0.0)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of each row of `docs` (doc_id, text), ASCII capitals lower-cased.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that the training
    text has), train_tokens, base_score (log10 probability by add-one word counts), score (log10
    probability by the context tree, of the bytes and an end) and bits_per_byte of the latter.
    A NULL text counts as empty; an empty text is a mere end. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), held_out().alias("held_out"))
    counts = saved(counted(docs))
    words = counts.where((F.col("kind") == WORD) & (F.col("n") > 0)).select("key", "uses", F.log10(F.col("n") + 1.0).alias("score"), "n")
    train, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    runs = saved(run_scores(counts.where(F.col("kind") == GRAM)))
    model = docs.sparkSession.sparkContext.broadcast((Table(words, FREQUENT_WORDS), Table(runs, FREQUENT_RUNS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_runs = model.value
        for batch in batches:
            texts = [t.lower() for t in text_bytes(batch["text"])]
            sizes, known, base, scores, others = [], [], [], [], {WORD: [], GRAM: []}
            for part in pieces(texts):
                codes, starts = grams(part)
                found, values = common_runs.look_up(codes)
                scores.append(np.add.reduceat(values, starts))
                missing = np.flatnonzero(~found)
                others[GRAM] += np.split(codes[missing], np.searchsorted(missing, starts[1:]))
            for text in texts:
                hashes = hashed_words(text)
                found, values = common_words.look_up(hashes)
                sizes.append(len(hashes))
                known.append(int(found.sum()))
                base.append(float(values.sum()))
                others[WORD].append(hashes[~found])
            columns = [sizes, known, base, np.concatenate(scores) if scores else [], [len(t) + 1 for t in texts]]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            rare = [pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, others[kind])]).astype(np.int32), np.concatenate([np.empty(0, np.int64), *others[kind]])
            ) for kind in (WORD, GRAM)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *map(pa.array, columns, types), *rare],
                ["doc_id", "held_out", "n_tokens", "known", "base", "common_score", "n_bytes", "words", "runs"],
            )

    columns = "doc_id long, held_out boolean, n_tokens long, known long, base double, common_score double, n_bytes long, words array<long>, runs array<long>"
    scored = saved(docs.mapInArrow(run, columns).withColumn("row", F.monotonically_increasing_id()))

    def joined(keys: str, scores: DataFrame, n: str, total: str) -> DataFrame:
        """How many of each row's `keys` are in `scores`, and the sum of their scores."""
        rare = scored.select("row", F.explode(keys).alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
        sums = rare.join(scores.select("key", "score"), "key").groupBy("row")
        return sums.agg(F.sum("times").alias(n), F.sum(F.col("times") * F.col("score")).alias(total))

    rows = scored.drop("words", "runs").join(joined("words", words, "more_known", "more_base"), "row", "left")
    rows = rows.join(joined("runs", runs, "more_runs", "more_score"), "row", "left")
    score = F.col("common_score") + F.coalesce("more_score", F.lit(0.0))
    each = float(np.log10(train + distinct + 1.0))
    return rows.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        score.alias("score"),
        (-score / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
