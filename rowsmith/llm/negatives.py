"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A row's score is its inner product with the anchor.  Anchors are joined to a minimum
spanning tree that starts at the origin.  If an anchor lies at distance d from its
parent, then a row's score differs from the one at the parent by at most d times the
row's norm.  So scores at the parent bound those at the child, and only rows whose
bounds overlap the wanted window are scored again.  Exact scores tighten the bounds
of the anchors further down.

Anchors grow with the table, so both sides are cut into blocks of bounded size and
each block of anchors meets each block of rows in a task of its own.  A task returns
the few best rows of its block for each anchor; a window keeps the best of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.llm.vectors import complete, integers
from rowsmith.session import cut_lineage, read_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW = (30, 90)
# A block of anchors; numbers in a block of rows; and blocks of rows that even a small table has.
BLOCK_ANCHORS = 4096
BLOCK_NUMBERS = 1 << 22
LEAST_BLOCKS = 16


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and distance to it of each vector in the minimum spanning tree from the origin (-1)."""
    vectors = vectors.astype(np.float64)
    squares = (vectors ** 2).sum(axis=1)
    parents, edges = np.full(len(vectors), -1), squares.copy()
    outside = np.ones(len(vectors), dtype=bool)
    for _ in range(len(vectors)):
        new = int(np.where(outside, edges, np.inf).argmin())
        outside[new] = False
        distances = squares + squares[new] - 2 * (vectors @ vectors[new])
        nearer = outside & (distances < edges)
        parents[nearer], edges[nearer] = new, distances[nearer]
    return parents, np.sqrt(np.maximum(edges, 0))


def walk(parents: np.ndarray, edges: np.ndarray, norms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Visit all anchors from the origin on: ``(anchor, low, high)`` with bounds on the scores of all rows.

    Whoever scores rows again writes the exact scores into both arrays.  Large
    subtrees come last, so few arrays are held at a time however deep the tree is.
    """
    children: list[list[int]] = [[] for _ in range(len(parents) + 1)]
    for anchor, parent in enumerate(parents):
        children[parent].append(anchor)
    order = [-1]
    for anchor in order:
        order.extend(children[anchor])
    below = np.ones(len(parents) + 1, dtype=np.int64)
    for anchor in reversed(order[1:]):
        below[parents[anchor]] += below[anchor]
    origin = np.zeros(len(norms))
    waiting = [(a, origin, origin) for a in sorted(children[-1], key=lambda a: -below[a])]
    while waiting:
        anchor, low, high = waiting.pop()
        # The margin covers rounding of the square roots.
        reach = edges[anchor] * norms * (1 + 1e-9) + 1e-3
        low, high = low - reach, high + reach
        yield anchor, low, high
        waiting.extend((a, low, high) for a in sorted(children[anchor], key=lambda a: -below[a]))


class Block:
    """Rows of one block as integers, by label and then id; of rows that repeat an id the smallest counts."""

    def __init__(self, table: pa.Table, width: int, scale: int):
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = integers(table["embedding"], width, scale)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[:1]] - 1))]
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        order = np.lexsort((ids, labels))
        self.ids, self.labels = ids[order], labels[order]
        # Exact as floating point: all sums stay far below 2**53.
        self.vectors = vectors[order].astype(np.float64)
        self.norms = np.sqrt((self.vectors ** 2).sum(axis=1))

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if 2 * len(places) > len(self.ids):
            return (self.vectors @ anchor)[places]
        return self.vectors[places] @ anchor

    def best(self, places: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Which of ``places`` come first: by score from the highest, ties by smaller id."""
        if len(places) > count:
            near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        else:
            near = np.arange(len(places))
        return near[np.lexsort((self.ids[places[near]], -scores[near]))][:count]


def _anchors(rows: DataFrame, is_anchor: Column, blocks: int, width: int, scale: int) -> DataFrame:
    """The anchors, each with its place in the tree of its block."""

    def run(table: pa.Table) -> pa.Table:
        block = Block(table, width, scale)
        parents, edges = spanning_tree(block.vectors)
        return pa.table({
            "anchor_block": pa.array(np.full(len(parents), table["anchor_block"][0].as_py()), pa.int32()),
            "place": np.arange(len(parents)), "parent": parents, "edge": edges, "vec_id": block.ids,
            "label": block.labels, "vector": pa.array(list(block.vectors.astype(np.int64)), pa.list_(pa.int64()))})

    cut = rows.where(is_anchor).withColumn("anchor_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return cut_lineage(cut.groupBy("anchor_block").applyInArrow(
        run, "anchor_block int, place long, parent long, edge double, vec_id long, label long, vector array<long>"))


def _meet(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], width: int, scale: int, choose, schema) -> DataFrame:
    """Every block of rows with every block of anchors: ``choose`` returns what is found for one anchor in a block."""
    of_anchors, of_rows = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(of_rows)).cast("int")).withColumn(
        "anchor_block", every(of_anchors))
    right = anchors.withColumn("row_block", every(of_rows))
    fields = [f.split()[0] for f in schema.split(", ")]

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            anchors, block = anchors.sort_by("place"), Block(rows, width, scale)
            vectors = integers(anchors["vector"], width, 1).astype(np.float64)
            known = anchors.drop_columns(["vector"]).to_pylist()
            for i, low, high in walk(anchors["parent"].to_numpy(), anchors["edge"].to_numpy(), block.norms):
                found.extend(choose(block, known[i], vectors[i], low, high))
        columns = zip(*found) if found else [[] for _ in fields]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(fields, columns)})

    keys = ["anchor_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _best_positives(count: int):
    def choose(block: Block, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple]:
        same = block.of_label(anchor["label"])
        places = np.arange(same.start, same.stop)
        places = places[block.ids[places] != anchor["vec_id"]]
        if len(places) > count:
            # At least ``count`` rows reach this score, so rows bounded below it can't be among the first.
            places = places[high[places] >= np.partition(low[places], -count)[-count]]
        low[places] = high[places] = scores = block.scores(places, vector)
        return [(anchor["vec_id"], int(block.ids[places[k]]), int(scores[k])) for k in block.best(places, scores, count)]

    return choose


def _best_negatives(count: int, window: tuple[int, int]):
    def choose(block: Block, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple]:
        # Whole scores from ``least`` to ``most`` percent of the positive's, both included.
        wanted = [(p, -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100)
                  for p in anchor["positives"] or []]
        wanted = [w for w in wanted if w[1] <= w[2]]
        if not wanted:
            return []
        overlap = (high >= min(w[1] for w in wanted)) & (low <= max(w[2] for w in wanted))
        overlap[block.of_label(anchor["label"])] = False
        places = np.flatnonzero(overlap)
        low[places] = high[places] = scores = block.scores(places, vector)
        found = []
        for positive, least, most in wanted:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            found.extend((anchor["vec_id"], positive["id"], positive["score"], int(block.ids[places[inside[k]]]),
                          int(scores[inside[k]])) for k in block.best(places[inside], scores[inside], count))
        return found

    return choose


def _first(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """Rows ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``rows`` are ``(vec_id, embedding, label)`` with whole numbers as labels.  An
    anchor's positives are the other rows of its label that score highest.  For each of
    them the best rows of other labels follow whose score is within ``window`` percent
    of the positive's.  Ties go to the smaller id.  Components count as whole numbers
    of 1/``scale``, so scores are exact.

    Rows without id, label or vector and vectors with a missing or infinite component
    take no part.  Of rows that repeat an id the one of the smallest label, then vector,
    counts.  Shorter vectors count as filled up with zeros.  Extra columns don't matter.
    """
    rows = rows.where(complete("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1)), F.max(F.size("embedding"))).first()
    width = max(1, width or 1)
    blocks = (max(1, -(-n_anchors // BLOCK_ANCHORS)), max(LEAST_BLOCKS, -(-n * width // BLOCK_NUMBERS)))
    anchors = _anchors(rows, is_anchor, blocks[0], width, scale)
    near = _first(_meet(rows, anchors, blocks, width, scale, _best_positives(positives),
                        "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = cut_lineage(anchors.join(near, F.col("vec_id") == F.col("anchor_id"), "left").drop("anchor_id"))
    found = _meet(rows, anchors, blocks, width, scale, _best_negatives(negatives, window),
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, against all others.

    Every seventh row takes the next of the ten labels, so that close rows of different
    labels occur also where labels follow the vectors.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)
