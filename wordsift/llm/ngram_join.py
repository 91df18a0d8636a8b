"""Similarity join of texts on their word n-grams.

Copies (equal words in equal order) first become one class each.  Min-hash
signatures of the classes are cut into bands; classes that share a band become
candidates, linked through one hub per band value, so no group is expanded into
pairs.  Inside each connected set of candidates the full n-gram sets are
compared in blocks, and only sums per document leave a task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsift.llm.batches import list_array, text_slices, texts_of
from wordsift.llm.components import connected_components
from wordsift.session import broadcast_if_small, cut_lineage

_words = re.compile(r"\w+").findall
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Classes compared at once; larger candidate sets are compared block by block.
BLOCK = 512


def choose_bands(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most selective rows that still find ``recall`` of pairs at ``similarity``."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall with so few hashes")


class _WordHashes(dict):
    """64-bit hash per word, remembered up to a fixed number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _grams(texts: list[str], n: int, known: _WordHashes) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Hashed n-grams of all texts, where each text's begin, and the texts' word hashes.

    A text of fewer words has one n-gram of all its words, an empty one none.
    """
    words = []
    for text in texts:
        split = _words(text.lower())
        words.append(np.fromiter(map(known.__getitem__, split), np.uint64, len(split)))
    padded = [np.concatenate([w, np.zeros(n - len(w), np.uint64)]) if 0 < len(w) < n else w for w in words]
    counts = np.array([max(0, len(w) - n + 1) for w in padded])
    flat = np.concatenate([*padded, np.zeros(n, np.uint64)])
    value = np.zeros(len(flat) - n, np.uint64)
    for k in range(n):
        value = (value ^ flat[k : len(value) + k]) * _STEP
        value ^= value >> np.uint64(29)
    value = value * _MIX
    value ^= value >> np.uint64(32)
    starts = np.concatenate([[0], np.cumsum([len(w) for w in padded])])[:-1]
    ends = np.cumsum(counts)
    where = np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
    return value[where], ends - counts, words


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """doc_id, ``copy`` (digest of the words in order) and the hashed bands of each text."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        random = np.random.default_rng(7)
        factors = random.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        masks = random.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
        for part in text_slices(batches, max_bytes=200_000):  # small enough for the processor's cache
            ids = part.column(0)
            grams, starts, words = _grams(texts_of(part), n, known)
            some = np.flatnonzero([len(w) > 0 for w in words])
            lowest = np.zeros((len(words), bands * rows), np.uint64)
            if len(some):
                own, space = starts[some], np.empty_like(grams)
                for k in range(bands * rows):
                    np.bitwise_xor(grams, masks[k], out=space)
                    np.multiply(space, factors[k], out=space)
                    lowest[some, k] = np.minimum.reduceat(space, own)
            value = np.zeros((len(words), bands), np.uint64)
            for k in range(rows):
                value = (value ^ lowest[:, k::rows]) * _STEP
                value ^= value >> np.uint64(31)
            digests = [xxhash.xxh3_128_digest(w.tobytes()) if len(w) else b"empty %d" % (i or 0) for w, i in zip(words, ids.to_pylist(), strict=True)]
            sizes = np.where([len(w) > 0 for w in words], bands, 0)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(digests, pa.binary()), list_array(np.concatenate([[0], np.cumsum(sizes)]), value[some].reshape(-1).view(np.int64), pa.int64())],
                names=["doc_id", "copy", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id bigint, copy binary, bands array<bigint>")


def _compare(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sorted sets reach the similarity."""
    sizes = np.array([len(s) for s in sets], float)
    value, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = np.bincount(column) > 1
    column, row = (np.cumsum(shared) - 1)[column[keep]] if (keep := shared[column]).any() else column[:0], row[keep]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6 * common
    np.fill_diagonal(linked, False)
    return linked


def _linked(group: dict[str, list], similarity: float) -> tuple[list[int], list[int], list[int]]:
    """Per class of one block pair: its id, the rows it links to, and the smallest id it is connected to here."""
    ids, blocks = np.array(group["doc_id"]), np.array(group["block"])
    linked = _compare([np.frombuffer(g, np.uint64) for g in group["grams"]], similarity)
    low, high = group["low"][0], group["high"][0]
    if low != high:  # pairs within a block are compared where it meets itself
        linked &= blocks[:, None] != blocks
    label = ids.copy()
    while True:
        reached = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(1))
        if (reached == label).all():
            return ids.tolist(), (linked @ np.array(group["copies"])).tolist(), label.tolist()
        label = reached


def similarity_join(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: which group of similar texts it is in, and how many it is similar to.

    Words are runs of letters and digits, in lower case; similarity is the
    Jaccard index of the sets of ``n`` consecutive words.  Returns ``doc_id``,
    ``class_id`` (smallest doc_id connected through similar pairs), ``copy_id``
    (smallest doc_id with the same words in the same order) and ``n_links``
    (other documents at ``similarity`` or above, copies included).

    Null texts and texts without words are similar to nothing.  Shorter texts
    compare as a whole.  Rows with a null doc_id are left out; doc_ids are
    expected to be unique, and rows repeating one are counted as copies.
    """
    bands, rows = choose_bands(similarity, recall)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = cut_lineage(_signatures(docs, n, bands, rows))
    classes = signed.groupBy("copy").agg(F.min("doc_id").alias("copy_id"), F.count("*").alias("copies"))
    classes = broadcast_if_small(cut_lineage(classes))
    members = cut_lineage(signed.select("doc_id", "copy").join(classes, "copy").select("doc_id", "copy_id", "copies"))

    leaders = members.where("doc_id = copy_id").select("doc_id", "copies").distinct()
    banded = signed.join(leaders.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")).where("hub < top")
    candidates = connected_components(banded.join(hubs, ["band", "value"]).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))

    # sets of more than BLOCK classes are dealt over blocks, and each pair of blocks meets once
    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    placed = candidates.join(blocks, "component").join(leaders, F.col("id") == F.col("doc_id"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
    placed = placed.select("doc_id", "component", "copies", "block", "n_blocks")

    def gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for part in text_slices(batches, max_bytes=1_000_000):
            grams, starts, _ = _grams(texts_of(part), n, known)
            sets = [np.unique(g).tobytes() for g in np.split(grams, starts[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sets, pa.binary())], names=[*part.schema.names[:-1], "grams"])

    sets = placed.join(docs, "doc_id").mapInArrow(
        gram_sets, "doc_id bigint, component bigint, copies bigint, block int, n_blocks bigint, grams binary"
    )
    other = F.explode(F.sequence(F.lit(0), (F.col("n_blocks") - 1).cast("int")))
    sets = sets.withColumn("other", other).select(
        "doc_id", "component", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "grams"
    )
    key = ["component", "low", "high"]
    names = [*key, "doc_id", "copies", "block", "grams"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: dict[str, list] = {c: [] for c in names}
        out: tuple[list, list, list] = ([], [], [])

        def finish() -> None:
            for column, values in zip(out, _linked(group, similarity), strict=True):
                column.extend(values)
            for values in group.values():
                values.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group["grams"] and row[:3] != (group["component"][0], group["low"][0], group["high"][0]):
                    finish()
                for c, value in zip(names, row, strict=True):
                    group[c].append(value)
        if group["grams"]:
            finish()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "links", "root"])

    found = sets.select(*names).repartition(*key).sortWithinPartitions(*key)
    found = cut_lineage(found.mapInArrow(compared, "doc_id bigint, links bigint, root bigint"))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))

    leader = leaders.select(F.col("doc_id").alias("copy_id")).join(links.withColumnRenamed("doc_id", "copy_id"), "copy_id", "left")
    leader = leader.join(groups.withColumnRenamed("id", "copy_id"), "copy_id", "left")
    # written first, so that the join can split a text with very many copies
    leader = broadcast_if_small(cut_lineage(leader))
    return members.join(leader, "copy_id").select(
        "doc_id",
        F.coalesce("component", "copy_id").alias("class_id"),
        "copy_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
