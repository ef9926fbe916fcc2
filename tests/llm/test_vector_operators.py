"""Hard negatives and vector codes against plain versions, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import codes, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, code string, row_block int, place int, vector string"


def sample_vectors(seed: int = 5, n: int = 700, width: int = 10) -> list[tuple]:
    """Clusters, equal vectors, NULLs, missing and infinite components and short vectors."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        vector = [c + rng.gauss(0, 0.4) for c in rng.choice(centres)]
        rows.append([i * 3 % 2000, vector, rng.randrange(4)])
    for i in range(n // 10):
        rows[n // 2 + i][1] = rows[n // 2 - 1][1]
    rows[5][1], rows[6][1], rows[7][1], rows[8][1] = None, [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)
    rows[9][1], rows[10][1], rows[11][2], rows[12][2] = [1.0, -2.0], [], None, None
    rows[20][0] = None
    return [(i, v, label, "x", 1, 2, "y") for i, v, label in rows]


def usable(rows: list[tuple], scale: int, width: int = 10) -> list[tuple]:
    kept = []
    for i, vector, label, *_ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(scale * float(np.float32(x))) for x in vector]
            kept.append((i, whole + [0] * (width - len(whole)), label))
    return kept


def expected_negatives(rows: list[tuple], step: int) -> list[tuple]:
    rows = [r for r in usable(rows, negatives.SCALE) if r[0] is not None and r[2] is not None]
    found = []
    for anchor, vector, label in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            found += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("block_anchors", [4096, 7])
def test_hard_negatives_equal_comparing_all_rows(spark, monkeypatch, block_anchors):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block_anchors)
    rows = sample_vectors()
    made = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0)
    assert made.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = expected_negatives(rows, 20)
    assert len(expected) > 300 and sorted(map(tuple, made.collect())) == expected


def test_hard_negatives_of_repeated_ids_and_of_nothing(spark):
    first = [r for r in sample_vectors(n=90) if r[0] is not None and r[2] is not None]
    ids = {r[0] for r in usable(first, 1)}
    again = [(i, [9.0] * 10, 7, *rest) for i, _, _, *rest in first if i in ids]
    find = lambda r: sorted(map(tuple, negatives.hard_negatives(
        spark.createDataFrame(r, SCHEMA), F.col("vec_id") % 2 == 0).collect()))
    assert find(first + again) == find(first) == expected_negatives(first, 2) != []
    assert find([]) == []


def test_tree_bounds_hold_and_only_overlapping_rows_are_left():
    rng = np.random.default_rng(1)
    rows = rng.integers(-300, 300, (400, 6)).astype(float)
    anchors = np.repeat(rows[:8], 10, axis=0) + rng.integers(-9, 9, (80, 6))
    parents, edges = negatives.spanning_tree(anchors)
    decided, seen = 0, []
    for i, low, high in negatives.walk(parents, edges, np.sqrt((rows ** 2).sum(axis=1))):
        exact = rows @ anchors[i]
        assert (low <= exact).all() and (exact <= high).all() and (parents[i] == -1 or parents[i] in seen)
        open_rows = (low <= 50_000) & (high >= 50_000)
        decided += (~open_rows).sum()
        low[open_rows] = high[open_rows] = exact[open_rows]
        seen.append(i)
    assert sorted(seen) == list(range(80)) and decided > 0.3 * 80 * 400


def test_transform_orders_by_sign_changes_and_keeps_distances():
    basis = codes.transform(np.eye(16, dtype=np.int64)).T
    assert [(np.diff(row) != 0).sum() for row in basis] == list(range(16))
    rng = np.random.default_rng(2)
    a, b = rng.integers(-99, 99, (2, 50, 11))
    assert (((codes.transform(a) - codes.transform(b)) ** 2).sum(axis=1) == 16 * ((a - b) ** 2).sum(axis=1)).all()
    assert codes.transform(np.array([[7], [-2]])).tolist() == [[7], [-2]]


def test_nearest_entry_equals_comparing_all_ties_to_the_lower():
    rng = np.random.default_rng(3)
    rows, entries = rng.integers(-3, 4, (3000, 5)), rng.integers(-3, 4, (90, 5))
    plain = ((rows[:, None] - entries) ** 2).sum(axis=2)
    entry, distance = codes.nearest(codes.transform(rows), codes.transform(entries))
    assert (entry == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def expected_codes(rows: list[tuple], entries: int) -> list[tuple]:
    kept = usable(rows, codes.SCALE, 12)
    cut = [[v[p * 3:p * 3 + 3] for p in range(4)] for _, v, _ in kept]
    start = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, kept[k][0] or 0))[:entries]
    books = [[cut[k][p] for k in start] for p in range(4)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda: [[min((distance(v[p], e), k) for k, e in enumerate(books[p])) for p in range(4)] for v in cut]
    for _ in range(4):
        chosen = pick()
        for p in range(4):
            members = {}
            for v, c in zip(cut, chosen):
                members.setdefault(c[p][1], []).append(v[p])
            for k, parts in members.items():
                books[p][k] = [sum(column) // len(parts) for column in zip(*parts)]
    sums, result = {}, []
    for (i, _, label), c in zip(kept, pick()):
        error = sum(d for d, _ in c)
        sums[label] = sums.get(label, 0) + error
        result.append((i, label, "".join(f"{k:02x}" for _, k in c), error))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return [(i, label, code, error, sums[label], hashlib.sha256(text.encode()).hexdigest())
            for i, label, code, error in result]


def test_vector_codes_equal_a_plain_version(spark):
    rows = sample_vectors(n=260)
    made = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=20)
    order = lambda r: (r[0] is None, r[0] or 0, r[2:])
    assert made.columns == ["vec_id", "label", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, made.collect()), key=order) == sorted(expected_codes(rows, 20), key=order)


def test_vector_codes_of_few_repeated_and_no_rows(spark):
    rows = [(1, [0.5, 0.25], 1, "", 0, 0, ""), (1, [0.5, 0.25], 1, "", 0, 0, ""), (None, [], None, "", 0, 0, "")]
    assert [(r.vec_id, r.error) for r in codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()].count((1, 0)) == 2
    assert codes.compress(spark.createDataFrame([], SCHEMA)).collect() == []
