"""Hard-negative mining for embedding training.

Every anchor vector gets its best-scoring other vectors of the same label (the
positives) and, for each of those, the best vectors of another label whose
score lies in a window just below it: near misses that are still no better
than the true match.

Scores are integer inner products.  Anchors and candidates are cut into tiles,
padded with zeros and multiplied by Strassen's recursion: seven half-size
products and a few additions instead of eight products.  Integers make these
additions exact, so a score doesn't depend on how the rows were cut.  Each task
keeps a short heap per anchor, and the heaps of all tasks are merged.

The anchors are sent to the tasks a bounded portion at a time.  Candidates
are never shuffled: two passes over them serve one portion, first for the
positives and then for the windows that these define.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vector components in one portion of the anchors: 32 MB on each executor's workers.
PORTION_CELLS = 4_000_000
# Rows and columns of a tile, and the size at which the recursion ends.
TILE_ANCHORS = 512
TILE_CANDIDATES = 2048
LEAF = 32
# Vectors at least this long (squared) would have scores near the limit of 64 bits.
LONGEST_SQUARED = 2.0**55

LEAST, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b``: in doubles where every sum stays below 2**53, as these are faster."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The four quarters of a matrix, with a row or column of zeros added where its size is odd."""
    rows, columns = x.shape
    if rows % 2 or columns % 2:
        x = np.pad(x, ((0, rows % 2), (0, columns % 2)))
    r, c = x.shape[0] // 2, x.shape[1] // 2
    return x[:r, :c], x[:r, c:], x[r:, :c], x[r:, c:]


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by Strassen's recursion.

    Sums and products may wrap around 64 bits on the way; the result is exact
    whenever it fits.
    """
    if min(a.shape + b.shape) <= LEAF:
        return _leaf_product(a, b)
    a11, a12, a21, a22 = _halves(a)
    b11, b12, b21, b22 = _halves(b)
    whole = multiply(a11 + a22, b11 + b22)
    lower = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    upper = multiply(a11 + a12, b22)
    product = np.empty((2 * a11.shape[0], 2 * b11.shape[1]), np.int64)
    r, c = a11.shape[0], b11.shape[1]
    product[:r, :c] = whole + left - upper + multiply(a12 - a22, b21 + b22)
    product[:r, c:] = right + upper
    product[r:, :c] = lower + left
    product[r:, c:] = whole - lower + right + multiply(a21 - a11, b11 + b12)
    return product[: a.shape[0], : b.shape[1]]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Heaps:
    """The best few (score, id) of many rows: high scores first, then small ids."""

    def __init__(self, rows: int, size: int):
        self.scores = np.full((rows, size), LEAST)
        self.ids = np.full((rows, size), NO_ID)

    def beats(self, rows, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which entries would enter the heap of their row."""
        last, last_id = self.scores[rows, -1], self.ids[rows, -1]
        return (scores > last) | ((scores == last) & (ids < last_id))

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in entries; one that is already there changes nothing."""
        if not rows.size:
            return
        size = self.scores.shape[1]
        touched = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, size)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, rows))  # ~ turns the order around and, unlike -, has no overflow
        rows, scores, ids = rows[order], scores[order], ids[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
        rows, scores, ids = rows[new], scores[new], ids[new]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        kept = rank < size
        self.scores[touched], self.ids[touched] = LEAST, NO_ID
        self.scores[rows[kept], rank[kept]], self.ids[rows[kept], rank[kept]] = scores[kept], ids[kept]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, score and id of all entries."""
        row, at = np.nonzero(self.ids != NO_ID)
        return row, self.scores[row, at], self.ids[row, at]


class Anchors:
    """A portion of the anchors, as the tasks use it."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        self.ids = rows["vec_id"].to_numpy()
        labels = rows["label"].to_pandas()
        self.label_names = pd.Index(labels.unique())
        self.labels = self.label_names.get_indexer(labels)
        self.matrix = _matrix(rows["vector"].chunk(0)) if len(rows) else np.zeros((0, 0), np.int64)
        self.positives: np.ndarray | None = None  # anchor row, positive id, its score

    def tiles(self, batches: Iterator[pa.RecordBatch]):
        """Scores of all anchors against all candidates, a tile at a time.

        Yields the anchors' rows, the candidates' ids, the scores and where
        the labels agree.  The first tile is narrow, so that heaps fill up on few entries.
        """
        width = TILE_CANDIDATES // 16
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            labels = self.label_names.get_indexer(batch.column("label").to_pandas())
            candidates = _matrix(batch.column("vector"))
            shared = min(candidates.shape[1], self.matrix.shape[1])
            start = 0
            while start < len(ids):
                at = slice(start, start + width)
                columns = np.ascontiguousarray(candidates[at, :shared].T)
                for first in range(0, len(self.ids), TILE_ANCHORS):
                    rows = np.arange(first, min(first + TILE_ANCHORS, len(self.ids)))
                    scores = multiply(self.matrix[rows, :shared], columns)
                    yield rows, ids[at], scores, self.labels[rows, None] == labels[at]
                start, width = at.stop, TILE_CANDIDATES

    def best_positives(self, batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        heaps = Heaps(len(self.ids), size)
        for rows, ids, scores, same in self.tiles(batches):
            same &= self.ids[rows, None] != ids
            row, column = np.nonzero(same & heaps.beats(rows[:, None], scores, ids))
            heaps.offer(rows[row], scores[row, column], ids[column])
        row, score, found = heaps.entries()
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(score), pa.array(found)], ["anchor", "score", "vec_id"])

    def best_in_windows(
        self, batches: Iterator[pa.RecordBatch], size: int, least_percent: int
    ) -> Iterator[pa.RecordBatch]:
        anchor, positive, high = self.positives.T
        low = -((-least_percent * high) // 100)
        # Windows of one anchor are neighbours: its tile entries are tried against the n-th of each.
        begin = np.searchsorted(anchor, np.arange(len(self.ids)))
        count = np.bincount(anchor, minlength=len(self.ids))
        lowest, highest = np.full(len(self.ids), NO_ID), np.full(len(self.ids), LEAST)
        np.minimum.at(lowest, anchor, low)
        np.maximum.at(highest, anchor, high)
        heaps = Heaps(len(anchor), size)
        for rows, ids, scores, same in self.tiles(batches):
            row, column = np.nonzero(~same & (scores >= lowest[rows, None]) & (scores <= highest[rows, None]))
            score, of = scores[row, column], rows[row]
            for nth in range(int(count[rows].max(initial=0))):
                has = count[of] > nth
                window, s, found = begin[of[has]] + nth, score[has], ids[column[has]]
                fits = (s >= low[window]) & (s <= high[window]) & heaps.beats(window, s, found)
                heaps.offer(window[fits], s[fits], found[fits])
        window, score, found = heaps.entries()
        columns = {
            "anchor": anchor[window],
            "anchor_id": self.ids[anchor[window]],
            "positive_id": positive[window],
            "positive_score": high[window],
            "negative_id": found,
            "negative_score": score,
        }
        yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _usable(vector: Column) -> Column:
    """Whether a float vector has scores: no null or non-finite component and not too long."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**31))
    squared = F.aggregate(vector, F.lit(0.0), lambda sum_, x: sum_ + F.pow(F.floor(x.cast("double") * 256), 2))
    return sound & (squared < LONGEST_SQUARED)


def _best(found: DataFrame, keys: list[str], score: str, name: str, size: int) -> DataFrame:
    """Merge heaps: the first ``size`` distinct entries per key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Positives and hard negatives of every row that meets the condition ``anchor``.

    ``vectors`` has ``vec_id`` (integer), ``label`` (any type) and
    ``embedding`` (array of numbers); other columns are ignored.  A component
    x counts as ``floor(256 * x)``.  Returns, for each anchor and each of its
    first ``positives`` rows of the same label, the first ``negatives`` rows of
    other labels that score from ``least_percent`` percent of the positive's
    score up to that score: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.  Higher scores
    come first, then smaller ids.

    Rows with a null id, label, vector or component, or an infinite or NaN
    component, take no part, nor do vectors whose scores could exceed 64 bits.
    Shorter vectors count as filled up with zeros.  Repeated rows count once;
    different rows with one id are candidates of their own, but none of them is
    a positive of the others.  An empty table gives an empty result.
    """
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = rows.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole_numbers(F.col("embedding")).alias("vector")
    )
    anchors = rows.where(anchor).distinct()
    cells = anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    portions = -(-cells // PORTION_CELLS) or 1
    results = []
    for portion in range(portions):
        mine = anchors.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(portions)) == portion)
        results.append(_mine(rows, Anchors(mine.toArrow()), positives, negatives, least_percent))
    return reduce(DataFrame.unionAll, results)


def _mine(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Hard negatives of one portion of the anchors."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(anchors)
    found = rows.mapInArrow(
        lambda batches: shared.value.best_positives(batches, positives), "anchor long, score long, vec_id long"
    )
    best = _best(found, ["anchor"], "score", "vec_id", positives).orderBy("anchor", "rank").toArrow()
    anchors.positives = np.stack([best[c].to_numpy() for c in ("anchor", "vec_id", "score")], axis=1)
    with_windows = context.broadcast(anchors)
    near = rows.mapInArrow(
        lambda batches: with_windows.value.best_in_windows(batches, negatives, least_percent),
        "anchor long, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _best(near, ["anchor", "positive_id", "positive_score"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
