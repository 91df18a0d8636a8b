"""Toxicity scores from a weighted lexicon.

Texts are lower-cased and folded (letters of other scripts that look Latin,
full-width letters, digits standing for letters), then one Aho-Corasick pass
finds all lexicon terms at word starts.  The summed weights, alone and relative
to the text's length, give a probability.  Benign phrases around a term cancel
its hits.  The lexicon, the benign phrases and the final weights are learned
from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from wordsift.llm.batches import text_slices, texts_of

# Letters of other scripts drawn like Latin ones, and digits used in place of letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
}
LOOKALIKES |= {chr(0xFF41 + i): chr(ord("a") + i) for i in range(26)}  # full-width letters

_SWAPS = re.compile("[" + "".join(LOOKALIKES) + "]")
_WORD = re.compile(r"[^\W\d_]+")

#: Lengths of word beginnings considered as lexicon terms, besides whole words.
PREFIX_LENGTHS = (4, 5, 6, 7, 8)


def fold(text: str) -> str:
    """Lower case with look-alike letters and digit substitutions mapped to plain letters."""
    return _SWAPS.sub(lambda m: LOOKALIKES[m[0]], text.lower())


@dataclass
class ToxicityModel:
    """Terms (``idea$`` is a whole word, ``idea`` a word beginning) with weights, benign phrases, final weights."""

    terms: dict[str, float]
    benign: set[str] = field(default_factory=set)
    weights: tuple[float, float, float] = (-4.0, 2.0, 2.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        """One automaton over all terms; a word beginning and a whole word may share a string."""
        found: dict[str, list[float]] = {}
        for term, weight in self.terms.items():
            found.setdefault(term.rstrip("$"), [0.0, 0.0])[term.endswith("$")] = weight
        if not found:
            return None
        machine = ahocorasick.Automaton()
        for word, weights in found.items():
            machine.add_word(word, (len(word), *weights))
        machine.make_automaton()
        return machine


def _evidence(text: str, machine: ahocorasick.Automaton | None, benign: set[str]) -> tuple[float, float]:
    """Summed weights of the terms in a text, and the same per 100 words."""
    if machine is None or not text:
        return 0.0, 0.0
    text = fold(text)
    best: dict[int, float] = {}
    for end, (length, part, whole) in machine.iter(text):
        start = end - length + 1
        if start and text[start - 1].isalpha():
            continue
        ends = end + 1 == len(text) or not text[end + 1].isalpha()
        weight = max(part, whole if ends else 0.0)
        if weight > best.get(start, 0.0):
            best[start] = weight
    if benign:
        for start in list(best):
            if any(p in benign for p in _phrases(text, start)):
                del best[start]
    total = sum(best.values())
    return total, 100 * total / (text.count(" ") + text.count("\n") + 1)


def _phrases(text: str, start: int) -> list[str]:
    """The word starting at ``start`` with its left and its right neighbour."""
    here = _WORD.match(text, start)
    after = _WORD.search(text, here.end(), here.end() + 40) if here else None
    before = _WORD.findall(text, max(0, start - 40), start)
    word = here[0] if here else ""
    return [f"{w} {word}" for w in before[-1:]] + ([f"{word} {after[0]}"] if after else [])


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -35, 35)))


def _inputs(evidence: list[tuple[float, float]]) -> np.ndarray:
    """Regression inputs: a constant, and total and relative evidence on a log scale."""
    both = np.log1p(np.array(evidence, float).reshape(-1, 2))
    return np.column_stack([np.ones(len(both)), both])


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``) instead of columns of those names.

    Reads ``text`` only, in whole; null counts as empty.  Texts without any term
    get the score of no evidence.
    """
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = StructType([*kept.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, weights = model.automaton(), np.array(model.weights)
        for part in text_slices(batches):
            values = _logit(_inputs([_evidence(t, machine, model.benign) for t in texts_of(part)]), weights)
            columns = [*part.columns, pa.array(values), pa.array((values >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score", "predicted"])

    return kept.mapInArrow(scored, schema)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term the number of toxic and other texts of a task that hold it."""
    counts = [Counter(), Counter()]

    def flush() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [terms, [counts[1][t] for t in terms], [counts[0][t] for t in terms]]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["term", "bad", "good"]
        )

    for part in text_slices(batches):
        for text, toxic in zip(texts_of(part), part.column(1).to_pylist(), strict=True):
            words = set(_WORD.findall(fold(text)))
            terms = {w[:k] for k in PREFIX_LENGTHS for w in words if len(w) >= k}
            terms.update(w + "$" for w in words if len(w) >= 3)
            counts[toxic].update(terms)
        if len(counts[0]) + len(counts[1]) > 500_000:
            yield flush()
    yield flush()


def _choose(rows: list, bad: int, good: int, min_weight: float, size: int) -> dict[str, float]:
    """Weighted terms without redundant ones: of a word and its beginnings, the longest that covers most texts."""
    weighted = []
    for r in rows:
        weight = math.log((r.bad + 0.5) / (bad + 1)) - math.log((r.good + 0.5) / (good + 1))
        if weight >= min_weight:
            weighted.append((r.bad, len(r.term), r.term, weight))
    chosen: dict[str, float] = {}
    covered: dict[str, int] = {}  # beginnings of chosen terms and the texts those cover
    for n, _, term, weight in sorted(weighted, reverse=True):
        word = term.rstrip("$")
        if covered.get(word, 0) >= 0.8 * n or any(chosen.get(word[:k], -9.0) >= weight - 0.7 for k in range(3, len(word) + 1)):
            continue
        chosen[term] = weight
        for k in range(3, len(word) + 1):
            covered[word[:k]] = covered.get(word[:k], 0) + n
        if len(chosen) == size:
            break
    return chosen


def fit(labelled: DataFrame, min_texts: int = 4, min_weight: float = 1.5, min_surprise: float = 25, size: int = 2000) -> ToxicityModel:
    """Learn a model from ``labelled`` (text, toxic 0 or 1), a bounded sample chosen by the caller.

    A term enters with ``min_texts`` toxic texts, a log ratio of ``min_weight``
    and a chi-square excess of ``min_surprise``, above what chance gives over all
    candidate terms.

    Terms are counted on the executors; only the strongest few thousand and two
    numbers per labelled text reach the driver.  Without texts of both labels the
    model has no terms and scores every text near 0.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    n = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    if not bad or not good:
        return ToxicityModel({})
    counted = rows.mapInArrow(_count_terms, "term string, bad bigint, good bigint").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    ratio = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
    expected = F.greatest((F.col("bad") + F.col("good")) * bad / (bad + good), F.lit(0.5))
    surprise = (F.col("bad") - expected) ** 2 / expected
    strongest = counted.where((F.col("bad") >= min_texts) & (F.log(ratio) >= min_weight) & (surprise >= min_surprise))
    strongest = strongest.orderBy(surprise.desc(), "term").limit(10 * size).collect()
    model = ToxicityModel(_choose(strongest, bad, good, min_weight, size))
    model.benign = _benign_phrases(rows, model)
    machine_model = ToxicityModel(model.terms, model.benign)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = machine_model.automaton()
        for part in text_slices(batches):
            found = [_evidence(t, machine, machine_model.benign) for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column(1), pa.array([a for a, _ in found], pa.float64()), pa.array([b for _, b in found], pa.float64())],
                names=["toxic", "total", "relative"],
            )

    sample = rows.mapInArrow(features, "toxic int, total double, relative double").toPandas()
    x, y = _inputs(sample[["total", "relative"]].to_numpy()), sample["toxic"].to_numpy(float)
    weights = np.zeros(3)
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = _logit(x, weights)
        slope = x.T @ (p - y) + 0.1 * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(3), slope)
    model.weights = tuple(map(float, weights))
    return model


def _benign_phrases(rows: DataFrame, model: ToxicityModel, min_texts: int = 5, size: int = 5000) -> set[str]:
    """Two-word phrases around a term that several harmless texts hold and no toxic one."""

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.automaton()
        for part in text_slices(batches):
            out: list[tuple[str, int]] = []
            for text, toxic in zip(texts_of(part), part.column(1).to_pylist(), strict=True):
                text, seen = fold(text), set()
                for end, (length, _, _) in machine.iter(text) if machine else ():
                    start = end - length + 1
                    if not start or not text[start - 1].isalpha():
                        seen.update(_phrases(text, start))
                out += [(p, toxic) for p in seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in out], pa.string()), pa.array([t for _, t in out], pa.int32())], names=["phrase", "toxic"]
            )

    counts = rows.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase")
    counts = counts.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where(f"bad = 0 and n >= {min_texts}")
    return {r.phrase for r in counts.orderBy(F.desc("n"), "phrase").limit(size).collect()}
