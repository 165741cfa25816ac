"""Nearest neighbours by stable random projections and a kd-tree.

Vectors are projected to a few dimensions with normal random numbers. For vectors at true
distance d the squared projected distance is d squared times a chi-square variable, so near
vectors are likely near in the projection too, and how likely is known exactly. Every block
of rows holds a kd-tree over its projections. A query takes the tree's leaves in order of
their projected distance, computes true scores there, and stops when, by the chi-square
law, a vector better than its k-th best has too small a chance to lie beyond. Queries go in
step: each takes its own next leaves, and a leaf is multiplied with all queries that want it.

The largest inner product is sought: one more coordinate brings all vectors to the same
length, after which the nearest vector is the one with the largest product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.llm.common import read_table, stored

DIMENSIONS = 6
LEAF = 256
STEPS = 8  # in which a query takes all leaves, if nothing stops it


def chi_square(x: np.ndarray, degrees: int = DIMENSIONS) -> np.ndarray:
    """P(chi-square <= x) for an even number of degrees of freedom."""
    half = np.asarray(x, float) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


def kd_order(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(order, starts, low, high): rows ordered so that each leaf is a run, and its box.

    Cells are halved at the median of their widest side until they have ``leaf`` rows."""
    order, cells, starts = np.arange(len(points)), [(0, len(points))], []
    while cells:
        a, b = cells.pop()
        if b - a <= leaf:
            starts.append(a)
            continue
        rows = order[a:b]
        side = int(np.argmax(np.ptp(points[rows], 0)))
        middle = (b - a) // 2
        order[a:b] = rows[np.argpartition(points[rows, side], middle)]
        cells += [(a, a + middle), (a + middle, b)]
    starts = np.sort(np.array(starts))
    return order, starts, np.minimum.reduceat(points[order], starts), np.maximum.reduceat(points[order], starts)


class Block:
    """The tree of one block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, projection: np.ndarray):
        lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        points = vectors @ projection[:-1] + lift[:, None] * projection[-1]
        order, self.starts, self.low, self.high = kd_order(points)
        self.ids, self.vectors, self.longest = ids[order], vectors[order], longest
        self.ends = np.append(self.starts[1:], len(ids))
        self.projection = projection

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), a row a query: about the ``k`` best rows but that with its ``own`` id,
        in no order. Places without a row have the score -inf."""
        n, leaves = len(queries), len(self.starts)
        at, far = queries @ self.projection[:-1], np.zeros((n, leaves))
        for low, high, x in zip(self.low.T, self.high.T, at.T[:, :, None]):
            far += np.maximum(np.maximum(low - x, x - high), 0) ** 2
        order, lengths = np.argsort(far, 1), (queries**2).sum(1)
        width, step = int((self.ends - self.starts).max()), -(-leaves // STEPS)
        ids, scores = np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf)
        active = np.arange(n)
        for first in range(0, leaves, step):
            if first:
                nearest = far[active, order[active, first]]
                reach = lengths[active] + self.longest**2 - 2 * scores[active].min(1)
                active = active[(reach > 0) & (chi_square(nearest / np.maximum(reach, 1e-300)) < confidence)]
                if not len(active):
                    break
            wanted = order[active, first:first + step]
            found = np.full((*wanted.shape, width), -np.inf)
            places = np.zeros(found.shape, np.int64)
            who = np.argsort(wanted, None, kind="stable")
            leaf, counts = np.unique(wanted, return_counts=True)
            for j, some in zip(leaf, np.split(who, np.cumsum(counts)[:-1])):
                a, b = self.starts[j], self.ends[j]
                row, slot = np.divmod(some, wanted.shape[1])
                found[row, slot, : b - a] = queries[active[row]] @ self.vectors[a:b].T
                places[row, slot, : b - a] = self.ids[a:b]
            found[places == own[active, None, None]] = -np.inf
            ids[active], scores[active] = _best(
                np.hstack([ids[active], places.reshape(len(active), -1)]), np.hstack([scores[active], found.reshape(len(active), -1)]), k
            )
        return ids, scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores of each row with their ids; of equal scores the smaller ids."""
    if scores.shape[1] <= k:
        return ids, scores
    take = np.argpartition(-scores, k - 1, 1)[:, :k]
    least = np.take_along_axis(scores, take, 1).min(1)
    for row in np.flatnonzero(((scores >= least[:, None]).sum(1) > k) & (least > -np.inf)):
        tied = np.flatnonzero(scores[row] >= least[row])
        take[row] = tied[np.lexsort((ids[row, tied], -scores[row, tied]))[:k]]
    return np.take_along_axis(ids, take, 1), np.take_along_axis(scores, take, 1)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector as doubles) of the rows that can be compared: not null, without null,
    infinite or undefined components, and not all zero."""
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(sound & F.exists("vector", lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.97, block_rows: int = 20_000,
    query_rows: int = 2000, seed: int = 11,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the k rows of ``vectors``
    with the largest inner product, the row of its own id left out.

    Both take (vec_id, vector) rows as :func:`usable` gives them, all of one length. Scores
    are exact; each true neighbour is found with at least about ``confidence`` chance. Equal
    scores go by the smaller id. Repeated ids are one candidate. Every row is indexed.
    Blocks of rows meet blocks of queries, a task a pair, so memory follows the block sizes."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest, size = vectors.agg(F.count("*"), F.max(norm), F.max(F.size("vector"))).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    projection = np.random.default_rng(seed).normal(size=(size + 1, DIMENSIONS))
    blocks = -(-count // block_rows)
    asked = -(-queries.count() // query_rows)

    def part(df, parts, other, first):
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        dealt = df.select("vec_id", "vector", own.alias("own"), each.alias("other"))
        return dealt.select(*(["own", "other"] if first else [F.col("other").alias("own"), F.col("own").alias("other")]), "vec_id", "vector")

    def search(rows: pa.Table, questions: pa.Table) -> pa.Table:
        def matrix(table):
            return np.array(table["vector"].combine_chunks().flatten().to_numpy()).reshape(table.num_rows, -1)

        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if rows.num_rows:
            ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
            block = Block(ids, matrix(rows)[first], longest, projection)
            for start in range(0, questions.num_rows, 128):
                some = questions.slice(start, 128)
                own = some["vec_id"].to_numpy()
                found, scores = block.search(matrix(some), own, k, confidence)
                row, place = np.nonzero(scores > -np.inf)
                out.append((own[row], found[row, place], scores[row, place]))
        return pa.table([np.concatenate(x) for x in zip(*out)], ["query_id", "vec_id", "score"])

    left = part(vectors, blocks, asked, True).groupBy("own", "other")
    right = part(queries.dropDuplicates(["vec_id"]), asked, blocks, False).groupBy("own", "other")
    found = left.cogroup(right).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best")
    )
    return best.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score")
    )


def run_nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = usable(read_table(spark, source, "embeddings"), "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
