"""Exact ranked search: the best documents for each of many items, by the words they share.

Documents are restricted to the words that items use.  Each task arranges its
documents in a tree: their words in order of frequency are paths, and documents
with the same most frequent words share the beginning of theirs.  Every node
knows the highest count of each word and the smallest length below it, so it
bounds the score of all its documents.  An item descends into the most promising
branch first and skips those that cannot reach its best scores so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import list_array, text_slices
from wordsift.operators.ranking import top_k_per_group
from wordsift.session import fresh_dir

#: A term is a run of letters, digits and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: Pairs of item and term that are searched for at once; more items take several passes over the documents.
ITEM_TERMS = 50_000

#: Counts that a tree holds at once (documents times terms), documents in a tree, and documents in a leaf.
CELLS, TREE, LEAF = 1 << 24, 4096, 64


def terms_of(text: Column) -> Column:
    """The different terms of a text, with A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit(TERM), 0))


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document ``n``, all its terms with repeats, and how often it holds each of ``terms`` (by position)."""
    place = {t.encode(): i for i, t in enumerate(terms)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, held = [], []
            for text in part.column(1).cast(pa.binary()).to_pylist():
                words = (text or b"").translate(_FOLD).split()
                sizes.append(len(words))
                held.append(Counter(filter(place.__contains__, words)))
            ends = np.cumsum([0, *map(len, held)])
            which = np.fromiter((place[t] for h in held for t in h), np.int32, ends[-1])
            times = np.fromiter((c for h in held for c in h.values()), np.int32, ends[-1])
            columns = [part.column(0), pa.array(sizes, pa.int64()), list_array(ends, which, pa.int32()), list_array(ends, times, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(counted, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def scores(times: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score per row of term counts: grows with each count, falls with the length measure ``m``."""
    return (weights * ((1_000_000_000 * times) // (1000 * times + 8 * m[:, None]))).sum(1)


class DocumentTree:
    """Documents under shared beginnings of their terms, most frequent term first.

    ``vectors`` holds the terms of each document as ascending ranks of frequency.
    Nodes lie in one list with the children of a node next to each other.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, vectors: list[np.ndarray], times: list[np.ndarray], width: int):
        order = sorted(range(len(ids)), key=lambda i: vectors[i].astype(">u4").tobytes())
        self.ids, self.m = ids[order], m[order]
        vectors = [vectors[i] for i in order]
        self.times = np.zeros((len(ids), width), np.int32)
        for row, i in enumerate(order):
            self.times[row, vectors[row]] = times[i]
        self.nodes = [(0, len(ids))]
        self.children: list[tuple[int, int]] = []
        while len(self.children) < len(self.nodes):
            first, last = self.nodes[len(self.children)]
            start = len(self.nodes)
            if last - first > LEAF:
                self.nodes += self._branches(vectors, first, last)
            self.children.append((start, len(self.nodes)))
        self.most = np.zeros((len(self.nodes), width), np.int32)
        self.least = np.zeros(len(self.nodes), np.int64)
        for node in reversed(range(len(self.nodes))):
            a, b = self.children[node]
            below, lengths = (self.most[a:b], self.least[a:b]) if a < b else (self.times[slice(*self.nodes[node])], self.m[slice(*self.nodes[node])])
            self.most[node], self.least[node] = below.max(0), lengths.min()

    @staticmethod
    def _branches(vectors: list[np.ndarray], first: int, last: int) -> list[tuple[int, int]]:
        """Ranges of documents by the first term in which they differ; small neighbours share a range."""
        a, b = vectors[first], vectors[last - 1]  # in sorted order, what these two share all documents between them share
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        depth = differ[0] if len(differ) else size
        following = np.array([v[depth] if len(v) > depth else -1 for v in vectors[first:last]])
        cuts = [0, *(np.flatnonzero(np.diff(following)) + 1).tolist(), last - first]
        if len(cuts) == 2:  # equal vectors
            cuts = [*range(0, last - first, LEAF), last - first]
        ranges, start = [], 0
        for here, after in zip(cuts[1:], [*cuts[2:], math.inf], strict=True):
            if after - start > LEAF:
                ranges.append((first + start, first + here))
                start = here
        return ranges

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this tree's documents, as sorted pairs (-score, doc_id)."""
        most, times = self.most[:, terms].astype(np.int64), self.times[:, terms]
        todo = [(math.inf, 0)]
        while todo:
            bound, node = todo.pop()
            if bound <= 0 or (len(best) == k and bound < -best[-1][0]):
                continue
            a, b = self.children[node]
            if a < b:
                bounds = scores(most[a:b], self.least[a:b], weights)
                todo += [(bounds[i], a + i) for i in np.argsort(bounds, kind="stable").tolist()]
                continue
            rows = slice(*self.nodes[node])
            found = scores(times[rows].astype(np.int64), self.m[rows], weights)
            good = np.flatnonzero(found >= max(1, -best[-1][0] if len(best) == k else 1))
            if len(good):
                best = sorted([*best, *zip((-found[good]).tolist(), self.ids[rows][good].tolist(), strict=True)])[:k]
        return best


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Best ``k`` documents per item within each task, for items (item_id, term) that fit on the driver."""
    wanted: dict = {}
    for item, term in items.collect():
        wanted.setdefault(item, []).append(term)
    terms = sorted({t for held in wanted.values() for t in held})
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "term-vectors")
    term_vectors(docs, terms).where("n > 0").write.parquet(path)
    vectors = spark.read.schema("doc_id bigint, n bigint, terms array<int>, times array<int>").parquet(path)

    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    by_frequency = np.argsort(-holding, kind="stable")
    rank = np.argsort(by_frequency)
    place = {t: i for i, t in enumerate(terms)}
    queries = [(item, ranks := np.sort(rank[[place[t] for t in held]]), weights[by_frequency[ranks]]) for item, held in wanted.items()]
    size = max(1, min(TREE, CELLS // max(1, len(terms))))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        waiting: list[tuple] = []

        def finish() -> None:
            ids, m, which, times = zip(*waiting, strict=True)
            tree = DocumentTree(np.array(ids), np.array(m), list(which), list(times), len(terms))
            for i, (_, ranks, w) in enumerate(queries):
                best[i] = tree.search(ranks, w, best[i], k)
            waiting.clear()

        for batch in batches:
            ids, n, which, times = batch.columns
            m = 10 + (90 * n.to_numpy() * n_docs) // max(1, n_terms)
            ends, which, times = which.offsets.to_numpy(), rank[which.values.to_numpy()], times.values.to_numpy()
            for doc_id, length, a, b in zip(ids.to_pylist(), m.tolist(), ends, ends[1:], strict=False):
                if a < b:
                    order = np.argsort(which[a:b])
                    waiting.append((doc_id, length, which[a:b][order], times[a:b][order]))
                if len(waiting) == size:
                    finish()
        if waiting:
            finish()
        found = [(item, doc_id, -score) for (item, _, _), held in zip(queries, best, strict=True) for score, doc_id in held]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "times").mapInArrow(searched, "item_id bigint, doc_id bigint, score bigint")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Each of an item's terms that a document holds adds to the score: more for rare
    terms, for repeated ones and in short documents (an integer form of BM25).
    Equal scores are ordered by doc_id; documents that share no weighty term with
    an item are not listed.  Whole texts count, without limits on length.

    Null and empty texts hold no terms: such items get no rows, such documents
    are not counted.  Rows that repeat an item_id (null included) are one item with
    the terms of all.  Documents with a null doc_id are left out; rows that repeat
    a doc_id are ranked one by one.  Other columns are ignored.
    """
    docs = docs.where("doc_id is not null")
    pairs = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.explode(terms_of(F.col("text"))).alias("term")).distinct()
    blocks = max(1, math.ceil(pairs.count() / ITEM_TERMS))
    found = None
    for block in range(blocks):
        part = _search_block(docs, pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        found = part if found is None else found.unionByName(part)
    best = top_k_per_group(found, ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k)
    return best.select("item_id", "rank", "doc_id", "score")
