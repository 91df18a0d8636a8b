"""Token counts that follow edits without encoding whole texts again.

A text is cut into pre-tokens, runs of which form blocks.  A segment tree over
the blocks holds characters and tokens per subtree.  An edit re-encodes only
the blocks it touches, plus the context that the pre-token pattern looks at,
until the new cuts meet an old block border; then the sums above are updated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wordsift.llm.batches import text_slices, texts_of

#: How the byte-level vocabularies cut texts into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after a pre-token's end that can decide where it ends.
CONTEXT = 2

BLOCK = 64


class Counter(dict):
    """Tokens per pre-token, remembered up to a fixed number of pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000):
        super().__init__()
        self.encoding = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.limit = limit

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        n = self[pre_token] = len(self.encoding.encode_ordinary(pre_token))
        return n


_SPLIT = regex.compile(PRE_TOKENS)


class CountTree:
    """Characters and tokens per block of pre-tokens, summed up a binary tree."""

    def __init__(self, leaves: np.ndarray):
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size : self.size + len(leaves)] = leaves
        level = self.size
        while level > 1:
            self.sums[level // 2 : level] = self.sums[level : 2 * level : 2] + self.sums[level + 1 : 2 * level : 2]
            level //= 2

    @classmethod
    def of(cls, text: str, counter: Counter) -> CountTree:
        return cls(_blocks(_SPLIT.findall(text), counter))

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaves(self) -> np.ndarray:
        """The blocks in use, without those that edits have emptied."""
        own = self.sums[self.size :]
        return own[own[:, 0] > 0]

    def block_at(self, position: int) -> tuple[int, int]:
        """The block that holds a character position, and where the block starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if start + self.sums[node, 0] <= position:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def put(self, block: int, chars: int, tokens: int) -> None:
        """Set a block's sums and add the difference to every subtree above."""
        node = block + self.size
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the new text and how many characters were encoded."""
        edited = text[:start] + new + text[end:]
        if not text:
            self.__init__(_blocks(_SPLIT.findall(edited), counter))
            return edited, len(edited)
        shift = len(edited) - len(text)
        first, begin = self.block_at(min(max(0, start - CONTEXT), len(text) - 1))
        last, old_end = first, begin + int(self.sums[self.size + first, 0])
        tokens, stop = 0, begin
        for match in _SPLIT.finditer(edited, begin):
            while old_end < len(text) and (old_end < end or old_end + shift < stop):
                last += 1
                old_end += int(self.sums[self.size + last, 0])
            if stop > begin and old_end >= end and stop == old_end + shift and stop >= start + len(new):
                break
            tokens += counter[match[0]]
            stop = match.end()
        else:
            last = self.size - 1
        for block in range(first + 1, last + 1):
            if self.sums[self.size + block, 0]:
                self.put(block, 0, 0)
        self.put(first, stop - begin, tokens)
        return edited, stop - begin


def _blocks(pre_tokens: list[str], counter: Counter) -> np.ndarray:
    """Characters and tokens of each run of ``BLOCK`` pre-tokens."""
    if not pre_tokens:
        return np.zeros((0, 2), np.int64)
    n = len(pre_tokens)
    both = np.column_stack([np.fromiter(map(len, pre_tokens), np.int64, n), np.fromiter(map(counter.__getitem__, pre_tokens), np.int64, n)])
    return np.add.reduceat(both, np.arange(0, n, BLOCK))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file (``base64 rank`` per line), read by Spark from any store."""
    lines = (r.value.split() for r in spark.read.text(path).collect())
    return {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)}


_TREE = ArrayType(StructType([StructField("chars", LongType()), StructField("tokens", LongType())]))
_ARROW_TREE = pa.list_(pa.struct([("chars", pa.int64()), ("tokens", pa.int64())]))


def _tree_column(trees: list[CountTree]) -> pa.Array:
    return pa.array([[{"chars": c, "tokens": n} for c, n in t.leaves().tolist()] for t in trees], _ARROW_TREE)


def _with_columns(docs: DataFrame, added: list[StructField]) -> tuple[DataFrame, list[str], StructType]:
    names = [c for c in docs.columns if c not in {f.name for f in added}]
    kept = docs.select(*[f"`{c}`" for c in names])
    return kept, [*names, *(f.name for f in added)], StructType([*kept.schema, *added])


def count(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole ``text`` and ``tree``, the blocks to keep for later edits.

    Null and empty texts have 0 tokens and an empty tree.  Columns of those two
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept, names, schema = _with_columns(docs, [StructField("n_tokens", LongType()), StructField("tree", _TREE)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for part in text_slices(batches):
            trees = [CountTree.of(t, counter) for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.tokens for t in trees], pa.int64()), _tree_column(trees)], names=names)

    return kept.mapInArrow(counted, schema)


def recount(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply ``edits`` to counted texts and bring ``text``, ``n_tokens`` and ``tree`` up to date.

    ``edits`` is an array of (start, end, text) in code points of the old text.
    They are applied from the right, so positions stay valid; one that reaches
    into the edit to its right, or is null, is left out.  ``n_encoded`` tells how
    many characters had to be encoded again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    added = [StructField("text", StringType()), StructField("n_tokens", LongType()), StructField("tree", _TREE), StructField("n_encoded", LongType())]
    rest = [c for c in docs.columns if c not in {"text", "n_tokens", "tree", "n_encoded", "edits"}]
    schema = StructType([*(docs.schema[c] for c in rest), *added])
    source = docs.select(*[f"`{c}`" for c in rest], "text", "tree", "edits")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for part in text_slices(batches):
            texts, trees, encoded = texts_of(part), [], []
            leaves, edits = (part.column(part.schema.get_field_index(c)) for c in ("tree", "edits"))
            for k, text in enumerate(texts):
                tree = CountTree(np.array([(b["chars"], b["tokens"]) for b in leaves[k].as_py() or ()], np.int64).reshape(-1, 2))
                n, free = 0, len(text)
                for e in sorted(edits[k].as_py() or (), key=lambda e: (e["start"], e["end"]), reverse=True):
                    if 0 <= e["start"] <= e["end"] <= free:
                        text, chars = tree.edit(text, e["start"], e["end"], e["text"] or "", counter)
                        n, free = n + chars, e["start"]
                texts[k] = text
                trees.append(tree)
                encoded.append(n)
            columns = [pa.array(texts, pa.string()), pa.array([t.tokens for t in trees], pa.int64()), _tree_column(trees), pa.array(encoded, pa.int64())]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(rest)], *columns], names=[f.name for f in schema])

    return source.mapInArrow(edited, schema)


