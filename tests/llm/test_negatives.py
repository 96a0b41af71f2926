"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import negatives


def plain(rows: list[tuple], every: int) -> set[tuple]:
    """Hard negatives by comparing each anchor with every row."""
    whole = [(i, np.floor(256 * np.array(v)).astype(np.int64), label) for i, v, label in rows]
    out = set()
    for anchor, vector, label in whole:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in whole if i != anchor and len(v) == len(vector))
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score][:10]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("tile, leaf, together", [(8192, 256, 2048), (60, 8, 7)])
def test_negatives_equal_all_pairs(spark, monkeypatch, tile, leaf, together):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "LEAF", leaf)
    monkeypatch.setattr(negatives, "TOGETHER", together)
    rng = np.random.default_rng(9)
    vectors = list(rng.normal(size=(500, 6)) * 0.3)
    vectors += [vectors[3]] * 200 + [np.round(v, 1) for v in vectors[:100]]
    rows = [(i, [float(x) for x in v], int(rng.integers(3))) for i, v in enumerate(vectors)]
    rows += [(2000 + i, [0.5, float(i), -0.25], i % 2) for i in range(12)] + [(3000, [0.1] * 6, 77)]
    odd = [(None, [0.1] * 6, 1), (4000, None, 1), (4010, [], 1), (4020, [0.1] * 6, None), (4030, [float("nan")] * 6, 1), (4040, [None] + [1.0] * 5, 1), (4050, [float("inf")] * 6, 1)]
    df = spark.createDataFrame([(*r, 5) for r in [*rows, rows[0], *odd]], "vec_id long, embedding array<double>, label int, rank int")
    found = negatives.hard_negatives(df.repartition(4), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 1000
    assert {tuple(r) for r in found} == plain(rows, 10)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0
