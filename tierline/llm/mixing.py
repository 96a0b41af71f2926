"""Mixing documents so that soft domains reach target shares of all tokens.

A naive Bayes classifier, fitted on labelled documents, gives each document a
probability for each domain: good, poor and toxic. Projected-gradient least squares then
finds a nonnegative rate for each document, so that the expected tokens of each domain
match their targets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import inf
from operator import add, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved, to_all_tasks

DOMAINS = ("good", "poor", "toxic")
# White space, commas and full stops separate tokens; each symbol is a token.
SEPARATOR = r"[\s,.]+|(?=[!#$%&*|])"
# Labelled documents of each language that the classifier is fitted on, about.
TRAINING_DOCUMENTS = 10_000
# Languages with fewer labelled documents share a model that is fitted on all languages.
LEAST_DOCUMENTS = 200
# A token tells of a domain if it is so many times as frequent there as elsewhere, and if chance alone
# would do that to fewer than one token in a million: a Poisson tail bound, as a natural logarithm.
LEAST_LIFT, LEAST_SURPRISE = 4.0, 13.8
# Documents with a token's average chance that are added to each domain, so that rare tokens don't weigh too much.
ADDED_DOCUMENTS = 5.0
# The log odds of a document's domains stay within this bound, which keeps memberships soft.
MOST_EVIDENCE = 6.0
STEPS, TOLERANCE = 15, 1e-3


@dataclass
class Classifier:
    """A Bernoulli naive Bayes model for each scope: a language, or 0 for all.

    That a telling token is absent says the more, the longer the document. `base` (scope,
    `prior_` and `absent_` of each domain) has the domains' log shares and what each distinct
    token of a document without telling ones adds; `added` (scope, token, and the domains) is
    what each telling token adds beyond that.
    """

    languages: list[str]
    base: DataFrame
    added: DataFrame


def scope(docs: DataFrame, languages: list[str]) -> Column:
    """The place of a document's language in `languages`, from 1, or 0: a number, so that grouping needs no sort."""
    if "lang" not in docs.columns or not languages:
        return F.lit(0).cast("long")
    return F.coalesce(F.array_position(F.array(*map(F.lit, languages)), F.col("lang").cast("string")), F.lit(0)).cast("long")


def distinct_tokens(text: str) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), SEPARATOR), ""))


def training_documents(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str]]:
    """(doc_id, domain) of about TRAINING_DOCUMENTS of each language, and the languages with enough of them."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    known = labels.select(F.col("doc_id").cast("long"), domain.alias("domain")).where("domain IS NOT NULL AND doc_id IS NOT NULL")
    known = known.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    known = saved(known.join(docs.select(F.col("doc_id").cast("long"), lang.alias("lang")), "doc_id").groupBy("doc_id", "domain").agg(F.min("lang").alias("lang")))
    sizes = known.groupBy("lang").count()
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < TRAINING_DOCUMENTS * 1_000_000
    large = [r["lang"] for r in sizes.where((F.col("count") >= LEAST_DOCUMENTS) & (F.col("lang") != "")).collect()]
    return saved(known.join(sizes, "lang").where(drawn).select("doc_id", "domain")), large


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fits on the labelled `docs`. Tokens are chosen and weighed within each scope, so that those of small languages count."""
    known, languages = training_documents(docs, labels)
    texts = docs.select(F.col("doc_id").cast("long"), scope(docs, languages).alias("scope"), "text").join(to_all_tasks(known), "doc_id")
    texts = texts.select("scope", "domain", distinct_tokens("text").alias("tokens"))

    def by_domain(rows: DataFrame, value: Column, prefix: str, *keys: str) -> DataFrame:
        """Sums of `value` for each domain, by scope and `keys`."""
        own = saved(rows.groupBy("scope", *keys).agg(*(F.sum(F.when(F.col("domain") == d, value).otherwise(0)).alias(prefix + d) for d in DOMAINS)))
        every = own.groupBy(*keys).agg(*(F.coalesce(F.sum(prefix + d), F.lit(0)).alias(prefix + d) for d in DOMAINS))
        return own.where("scope <> 0").unionByName(every.withColumn("scope", F.lit(0).cast("long")))

    total = lambda prefix="": reduce(add, (F.col(prefix + d) for d in DOMAINS))
    sizes = by_domain(texts, F.lit(1), "docs_").join(by_domain(texts, F.coalesce(F.size("tokens"), F.lit(0)), "tokens_"), "scope")
    held = by_domain(texts.select("scope", "domain", F.explode("tokens").alias("token")), F.lit(1), "", "token")
    held = held.join(F.broadcast(sizes), "scope")
    telling = F.lit(False)
    for d in DOMAINS[1:]:  # good documents are those without such tokens
        expected = (total() - F.col(d) + 1) / (total("docs_") - F.col(f"docs_{d}") + 1) * F.col(f"docs_{d}")
        surprise = F.when(F.col(d) > 0, F.col(d) * F.log(F.col(d) / expected) - F.col(d) + expected)
        telling |= (F.col(d) >= expected * LEAST_LIFT) & (surprise >= LEAST_SURPRISE)
    # Chances and lengths lean on those of all domains, the more so in a small domain.
    leaning = lambda own, every, d: (F.col(own) + every / total("docs_") * ADDED_DOCUMENTS) / (F.col(f"docs_{d}") + ADDED_DOCUMENTS)
    length = lambda d: F.greatest(leaning(f"tokens_{d}", total("tokens_"), d), F.lit(1.0))
    chance = lambda d: F.least(leaning(d, total(), d), F.lit(0.999))
    odds = [(F.log(chance(d) / (1 - chance(d))) - F.log(length(d))).alias(d) for d in DOMAINS]
    absent = [(F.log1p(-chance(d)) / length(d)).alias(f"absent_{d}") for d in DOMAINS]
    added = saved(held.where(telling).select("scope", "token", *odds, *absent))
    absent = added.groupBy("scope").agg(*(F.sum(f"absent_{d}").alias(f"absent_{d}") for d in DOMAINS))
    prior = [F.log((F.col(f"docs_{d}") + 1) / (total("docs_") + len(DOMAINS))).alias(f"prior_{d}") for d in DOMAINS]
    base = saved(sizes.select("scope", *prior).join(absent, "scope", "left").fillna(0.0))
    return Classifier(languages, base, added.select("scope", "token", *DOMAINS))


def memberships(docs: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, n_tokens and a probability for each domain, for each distinct doc_id."""
    words = F.array_remove(F.split(F.lower("text"), SEPARATOR), "")
    # Counted before the tokens are unfolded, so once for each text.
    texts = docs.select(F.col("doc_id").cast("long"), scope(docs, model.languages).alias("scope"), words.alias("words"))
    texts = texts.select("doc_id", "scope", F.coalesce(F.array_size("words"), F.lit(0)).alias("n"), F.array_distinct("words").alias("tokens"))
    texts = texts.select("doc_id", "scope", "n", F.posexplode_outer("tokens").alias("at", "token"))
    found = (
        texts.join(F.broadcast(model.added), ["scope", "token"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("n_tokens"),
            F.count("token").alias("distinct"),
            F.max("scope").alias("scope"),
            *(F.coalesce(F.sum(d), F.lit(0.0)).alias(f"added_{d}") for d in DOMAINS),
        )
    )
    scored = found.join(F.broadcast(model.base), "scope", "left")
    score = lambda d: F.col(f"prior_{d}") + F.col("distinct") * F.col(f"absent_{d}") + F.col(f"added_{d}")
    scored = scored.select("doc_id", "n_tokens", *(score(d).alias(d) for d in DOMAINS))
    odds = [F.exp(F.greatest(F.col(d) - F.greatest(*DOMAINS), F.lit(-MOST_EVIDENCE))).alias(d) for d in DOMAINS]
    scored = scored.select("doc_id", "n_tokens", *odds)
    return scored.select("doc_id", "n_tokens", *((F.col(d) / reduce(add, map(F.col, DOMAINS))).alias(d) for d in DOMAINS))


def rate(steps: list[dict[str, float]]) -> Column:
    """The rate of a document after gradient `steps` from 1, none of which leads below 0."""
    out = F.lit(1.0)
    for step in steps:
        out = F.greatest(F.lit(0.0), out - sum((F.col(d) * F.lit(step[d]) for d in DOMAINS), F.lit(0.0)))
    return out


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], growth: float = 1.0) -> DataFrame:
    """A rate and a number of copies for each document of `docs` (doc_id, text).

    `labels` has doc_id, quality and toxic (0 or 1). `targets` are the domains' shares of
    `growth` times the present tokens. Returns doc_id, n_tokens, the membership in each
    domain, rate and copies (the rate, rounded up or down at random by doc_id).

    Rows that share a doc_id count as one document, rows without one too. NULL and empty
    texts have no tokens and get the rate of their domains' shares. Without labels,
    all documents are alike, and targets can't be told apart.

    Each step reads the stored memberships once and brings back a few sums. The gradient is
    scaled by how the domains' tokens overlap in documents whose rate isn't 0.
    """
    members = saved(memberships(docs, fit_classifier(docs, labels)))
    steps: list[dict[str, float]] = []
    left = inf
    for _ in range(STEPS):
        rated = members.select("n_tokens", *DOMAINS, rate(steps).alias("rate"))
        weight = lambda *of: reduce(mul, map(F.col, of), F.col("n_tokens").cast("double"))
        free = F.when(F.col("rate") > 0, 1.0).otherwise(0.0)
        sums = rated.agg(
            F.sum(weight()),
            *(F.sum(weight(d, "rate")) for d in DOMAINS),
            *(F.sum(weight(d, e) * free) for d in DOMAINS for e in DOMAINS),
        ).first()
        if not sums[0]:
            break
        total, size = sums[0] * growth, len(DOMAINS)
        off = np.array(sums[1 : size + 1]) - [total * targets.get(d, 0.0) / sum(targets.values()) for d in DOMAINS]
        left, before = float(abs(off).max()), left
        if left <= TOLERANCE * total or left > 0.9 * before:
            break
        scale = np.array(sums[size + 1 :]).reshape(size, size) + np.eye(size) * 1e-4 * total
        steps.append(dict(zip(DOMAINS, map(float, np.linalg.solve(scale, off)), strict=True)))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return members.withColumn("rate", rate(steps)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], growth: float = 1.0) -> DataFrame:
    """The rows of `docs`, each as many times as `mixing_rates` has copies of it."""
    copies = mixing_rates(docs, labels, targets, growth).where("copies > 0").select(F.col("doc_id").alias("of"), "copies")
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(copies, F.col("row.doc_id").cast("long").eqNullSafe(F.col("of")))
    return kept.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
