"""Exact nearest vectors by inner product with an M-tree.

Vectors get one more component that makes them equally long; the nearest of
these by distance then has the highest inner product.  The vectors are dealt
over subtrees of bounded size.  Each subtree is read by one task, to which the
queries are sent in blocks.  It holds pages of vectors around a centre with a covering
radius, and per vector its distance to the centre.  A query visits pages in the
order of what they can hold at best; the stored distances and the triangle
inequality exclude pages, and vectors within pages, without computing products.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordsift.session import fresh_dir

PAGE = 256
#: Bytes of vectors in a subtree and in a block of queries, at 8 bytes a component.
SUBTREE = 8_000_000
QUERIES = 1_000_000


def _dealt(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors packed into groups of about ``size`` bytes by a hash of their row, and the number of groups."""
    total = vectors.agg(F.sum(8 * (F.size("vector") + 1))).first()[0] or 0
    n = max(1, math.ceil(total / size))
    # the vector takes part, so that even rows with one vec_id are spread
    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int"))
    return dealt.groupBy("part").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows")), n


def _matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and an integer matrix of packed vectors; shorter vectors are filled with zeros."""
    ids, vectors = rows.values.field("vec_id").to_numpy(), rows.values.field("vector")
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(ids), max(1, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return ids, out


def _lift(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Add a component that makes all vectors as long as the longest, whose squared length is returned."""
    x = vectors.astype(float)
    squares = (x * x).sum(1)
    most = squares.max(initial=0.0)
    return np.column_stack([x, np.sqrt(most - squares)]), most


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each subtree's vectors into pages by halving along the direction between two far vectors."""
    for batch in batches:
        for part, rows in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids, vectors = _matrix(rows)
            lifted, most = _lift(vectors)
            root = lifted.mean(0)
            todo, out = [np.arange(len(ids))], []
            while todo:
                own = todo.pop()
                x = lifted[own]
                centre = x.mean(0)
                away = np.sqrt(((x - centre) ** 2).sum(1))
                if len(own) > PAGE and away.max() > 0:
                    a = x[away.argmax()]
                    b = x[((x - a) ** 2).sum(1).argmax()]
                    order = own[np.argsort(x @ (b - a), kind="stable")]
                    todo += [order[: len(own) // 2], order[len(own) // 2 :]]
                    continue
                for k in range(0, len(own), PAGE):  # equal vectors cannot be halved
                    near = np.argsort(away[k : k + PAGE], kind="stable") + k
                    to_root = float(np.sqrt(((centre - root) ** 2).sum()))
                    out.append((part, most, root, to_root, centre, float(away[near].max()), ids[own[near]], vectors[own[near]], away[near]))
            columns = list(zip(*out, strict=True))
            lists = [[v.reshape(-1).tolist() for v in c] if isinstance(c[0], np.ndarray) else list(c) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(lists, _ARROW_PAGE, strict=True)], names=_PAGE_NAMES)


_PAGE_NAMES = ["part", "most", "root", "to_root", "centre", "radius", "ids", "vectors", "away"]
_FLOATS, _LONGS = pa.list_(pa.float64()), pa.list_(pa.int64())
_ARROW_PAGE = [pa.int32(), pa.float64(), _FLOATS, pa.float64(), _FLOATS, pa.float64(), _LONGS, _LONGS, _FLOATS]
_PAGE_SCHEMA = (
    "part int, most double, root array<double>, to_root double, centre array<double>, radius double, "
    "ids array<bigint>, vectors array<bigint>, away array<double>"
)


class _Subtree:
    """The pages of one subtree, ready for searches."""

    def __init__(self, pages: list[dict]):
        self.most, self.root = pages[0]["most"], np.array(pages[0]["root"])
        self.to_root = np.array([p["to_root"] for p in pages])
        self.centres = np.array([p["centre"] for p in pages])
        self.radii = np.array([p["radius"] for p in pages])
        self.pages = [(np.array(p["ids"]), np.array(p["vectors"]).reshape(len(p["ids"]), -1), np.array(p["away"])) for p in pages]

    def best(self, own: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) for a query; its own row does not count."""
        width = self.centres.shape[1] - 1
        query = np.concatenate([query[:width], np.zeros(max(0, width - len(query)), np.int64)])
        point = np.append(query.astype(float), 0.0)
        square = float(point @ point)
        found: list[tuple[int, int]] = []  # (-score, id), best first
        reach = math.inf

        # pages by the least distance they can hold; the distance to the root alone gives a first bound
        from_root = math.sqrt(((point - self.root) ** 2).sum())
        bounds = np.abs(from_root - self.to_root) - self.radii
        queue = [(bound, page, None) for page, bound in enumerate(bounds.tolist())]
        heapq.heapify(queue)
        while queue and queue[0][0] <= reach:
            _, page, distance = heapq.heappop(queue)
            if distance is None:
                distance = math.sqrt(((self.centres[page] - point) ** 2).sum())
                heapq.heappush(queue, (distance - self.radii[page], page, distance))
                continue
            ids, vectors, away = self.pages[page]
            # vectors are sorted by distance to the centre: only this stretch can be within reach
            a, b = np.searchsorted(away, [distance - reach, distance + reach]) if found else (0, len(ids))
            a, b = max(0, a - 1), b + 1
            scores = (vectors[a:b] @ query).tolist()
            found = sorted([*found, *((-s, i) for s, i in zip(scores, ids[a:b].tolist(), strict=True) if i != own)])[:k]
            if len(found) == k:
                reach = math.sqrt(max(0.0, square + self.most + 2 * found[-1][0])) * (1 + 1e-9) + 1e-6
        return [(-s, i) for s, i in found]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k rows of ``vectors`` with the highest inner product, exactly.

    Both tables hold ``vec_id`` and ``vector`` (array of bigint, no nulls inside).
    A query's own vec_id is not among its results; ties go to the smaller vec_id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Rows with a
    null vector or vec_id take no part; missing components count as 0.  The index
    is written to the shared work folder.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and vector is not null"
    packed, n_parts = _dealt(vectors.where(usable).select("vec_id", "vector"), SUBTREE)
    index = fresh_dir(spark, "metric-index")
    packed.mapInArrow(_build, _PAGE_SCHEMA).write.parquet(index)
    pages = spark.read.schema(_PAGE_SCHEMA).parquet(index)
    subtrees = pages.groupBy("part").agg(F.collect_list(F.struct(*_PAGE_NAMES[1:])).alias("pages"))

    blocks, _ = _dealt(queries.where(usable).select("vec_id", "vector"), QUERIES)
    blocks = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"), F.col("rows").alias("queries"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, part = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column(1)[row].is_valid:  # a subtree comes before the queries that are sent to it
                    tree, part = _Subtree(batch.column(1)[row].as_py()), batch.column(0)[row].as_py()
                elif part == batch.column(0)[row].as_py():
                    ids, matrix = _matrix(batch.column(2)[row])
                    out = [(q, i, s) for q, v in zip(ids.tolist(), matrix, strict=True) for s, i in tree.best(q, v, k)]
                    columns = list(zip(*out, strict=True)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    met = subtrees.unionByName(blocks, allowMissingColumns=True).select("part", "pages", "queries")
    met = met.repartitionById(n_parts, F.col("part")).sortWithinPartitions("part", F.col("pages").isNull())
    found = met.mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
