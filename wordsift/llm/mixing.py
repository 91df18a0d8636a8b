"""Mixing documents so that the tokens per domain meet target weights.

A classifier fitted on a labelled table gives each document a probability per
domain, so documents belong to several domains in part.  Projected-gradient
least squares then finds a rate per document, never below a floor, whose
expected tokens per domain match the targets.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordsift.session import cut_lineage

#: Evidence of the classifier: shares and averages that differ between kinds of text, cut into bins.
BINS = 12

#: Telling words per domain, and the least share of documents by which a domain must use one more often than others.
TELLING, MORE_OFTEN = 32, 0.2


@dataclass(frozen=True)
class DomainModel:
    """What tells domains apart; iterates over their names."""

    words: list[list[str]]
    """Per domain its telling words."""
    scores: dict[str, list[list[float]]]
    """Log-probabilities per domain: first the domain's own, then per evidence and bin."""

    def __iter__(self) -> Iterator[str]:
        return iter(self.scores)


def _words(text: Column) -> Column:
    """Words in lower case; marks and white space part them."""
    marks = "\n\t\r" + string.punctuation
    return F.split(F.translate(F.lower(text), marks, " " * len(marks)), " ")


def telling_words(labelled: DataFrame) -> list[list[str]]:
    """Per domain, in alphabetical order, the words that most set its documents apart, from rows (text, domain)."""
    sizes = {r.domain: r["count"] for r in labelled.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        return []
    held = labelled.select("domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).where("word != ''")
    shares = [F.count_if(F.col("domain") == d) / sizes[d] for d in domains]
    shared = held.groupBy("word").agg(*[s.alias(f"_{k}") for k, s in enumerate(shares)])
    every = sum((F.col(f"_{k}") for k in range(len(domains))), F.lit(0.0))
    others = max(1, len(domains) - 1)
    more = [F.struct(F.lit(k).alias("k"), (F.col(f"_{k}") - (every - F.col(f"_{k}")) / others).alias("more")) for k in range(len(domains))]
    found = shared.select("word", F.inline(F.array(*more))).where(F.col("more") >= MORE_OFTEN)
    best = Window.partitionBy("k").orderBy(F.desc("more"), "word")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= TELLING).collect()
    return [sorted(r.word for r in top if r.k == k) for k in range(len(domains))]


def evidence(text: Column, telling: list[list[str]]) -> dict[str, Column]:
    """Numbers from 0 to about 1 that describe how a text is written.

    They tell its characters, how often words repeat, and which domains' telling words it uses.
    """
    text = F.coalesce(text, F.lit(""))
    size = F.octet_length(text)

    def count(characters: str) -> Column:
        # dropping a string and comparing sizes is far cheaper than looking at each character
        return sum((size - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))

    def share(characters: str, scale: float) -> Column:
        return scale * count(characters) / F.greatest(size, F.lit(1))

    # one pass leaves capitals, punctuation and symbols, which are few
    special = F.regexp_replace(text, r"[a-z \n[^\p{Lu}\p{P}\p{S}]]++", "")
    capitals = F.regexp_count(special, F.lit(r"\p{Lu}"))
    words = _words(text)
    different = F.array_distinct(words)
    # on a log scale, the share of different words hardly depends on a text's length
    variety = F.log(F.size(different) + 1.0) / F.log(F.size(words) + 1.0)

    def listed(some: list[str]) -> Column:
        return F.array(*map(F.lit, some)).cast("array<string>")

    told = F.array_intersect(different, listed(sorted({w for own in telling for w in own})))

    return {
        "size": F.log10(size + 1.0) / 6,
        "spaces": share(" ", 3),
        "lines": share("\n", 50),
        "marks": 4 * (F.length(special) - capitals) / F.greatest(size, F.lit(1)),
        "capitals": 2 * capitals / F.greatest(size, F.lit(1)),
        "repetition": F.greatest(F.lit(0.0), 1 - 2 * (1 - variety)),
        "other letters": 2 * (size - F.length(text)) / F.greatest(size, F.lit(1)),
    } | {
        f"words of domain {k}": F.size(F.array_intersect(told, listed(own))) / F.greatest(F.size(told), F.lit(1))
        for k, own in enumerate(telling)
    }


def _binned(docs: DataFrame, kept: list[str], telling: list[list[str]]) -> DataFrame:
    """``kept`` and ``bins``, one small number per kind of evidence."""
    found = evidence(F.col("text"), telling)
    bins = F.array(*[F.least(F.floor(v * BINS), F.lit(BINS - 1)).cast("int") for v in found.values()])
    return docs.select(*kept, bins.alias("bins"))


def fit_domains(labelled: DataFrame) -> DomainModel:
    """A model fitted on rows (text, domain).

    Rows with a null domain are left out.  The model has a bounded size per domain.
    """
    labelled = cut_lineage(labelled.where("domain is not null").select("text", "domain"))
    telling = telling_words(labelled)
    # materialised, else the evidence is worked out again for each of its kinds
    rows = cut_lineage(_binned(labelled, ["domain"], telling))
    counts = rows.select("domain", F.posexplode("bins").alias("kind", "bin")).groupBy("domain", "kind", "bin").count().collect()
    kinds = len(evidence(F.lit(""), telling))
    table: dict[str, list[list[float]]] = {}
    for r in counts:
        table.setdefault(r.domain, [[0.0] * BINS for _ in range(kinds)])[r.kind][r.bin] = r["count"]
    total = sum(sum(t[0]) for t in table.values())
    scores = {
        d: [[math.log(sum(t[0]) / total)], *([math.log((n + 0.5) / (sum(row) + 0.5 * BINS)) for n in row] for row in t)]
        for d, t in sorted(table.items())
    }
    return DomainModel(telling, scores)


def memberships(docs: DataFrame, model: DomainModel, kept: list[str]) -> DataFrame:
    """``kept`` and ``membership``, the probability of each domain in the model's order, rounded to thousandths.

    Rounding leaves few different memberships, over which documents can be summed up.
    """

    def logit(rows: list[list[float]]) -> Column:
        terms = [F.get(F.array(*map(F.lit, row)), F.get("bins", F.lit(k))) for k, row in enumerate(rows[1:])]
        return sum(terms, F.lit(rows[0][0]))

    # one column per domain and step: inside a lambda, Spark would work out the evidence again for each element
    domains = [f"_{d}" for d in range(len(model.scores))]
    scores = [logit(r).alias(d) for d, r in zip(domains, model.scores.values(), strict=True)]
    scored = _binned(docs, kept, model.words).select(*kept, *scores)
    top = scored.withColumn("_top", F.greatest(*domains, F.lit(-1e9)))
    odds = top.select(*kept, *[F.exp(F.col(d) - F.col("_top")).alias(d) for d in domains])
    total = odds.withColumn("_total", sum((F.col(d) for d in domains), F.lit(0.0)))
    return total.select(*kept, F.array(*[F.round(F.col(d) / F.col("_total"), 3) for d in domains]).alias("membership"))


def fit_rates(groups: DataFrame, targets: list[float], floor: float = 0.0, rounds: int = 60, tolerance: float = 5e-4) -> tuple[list[list[float]], list[float]]:
    """Steps that turn a membership into a rate, and the gap that remains per domain, from rows (membership, tokens).

    Minimises the squared gap between the expected tokens per domain and
    ``targets`` (shares of all tokens) by accelerated projected gradient over the
    rates.  Each round is one sum over ``groups``; a rate depends on the
    membership alone, so the rounds' gaps, one number per domain, describe all
    rates.  A row's rate is recovered by ``rate``.  Targets out of reach, such as
    those of a domain without documents, leave a gap after the last round.
    """
    n = len(targets)
    member = [F.get("membership", F.lit(d)) for d in range(n)]
    total = groups.agg(F.sum("tokens")).first()[0] or 1
    weight = F.col("tokens") / F.lit(float(total))
    gram = groups.agg(*[F.sum(weight * member[a] * member[b]) for a in range(n) for b in range(n)]).first()
    largest = max(sum(abs(gram[a * n + b] or 0.0) for b in range(n)) for a in range(n)) or 1.0  # bounds the curvature
    steps: list[list[float]] = []

    def gaps(point: str) -> list[float]:
        rated = groups.withColumn("rate", rate(F.col("membership"), steps, floor)[point])
        got = rated.agg(*[F.sum(weight * F.col("rate") * m) for m in member]).first()
        return [t - (g or 0.0) for t, g in zip(targets, got, strict=True)]

    for k in range(rounds):
        ahead = gaps("ahead")
        if max(map(abs, ahead)) < tolerance:
            break
        steps.append([*(g / largest for g in ahead), k / (k + 3)])
    return steps, gaps("now")


def rate(membership: Column, steps: list[list[float]], floor: float = 0.0) -> Column:
    """Rate of a membership after the given steps: ``now``, and ``ahead`` where the next step would start."""
    start = F.struct(F.lit(max(1.0, floor)).alias("now"), F.lit(max(1.0, floor)).alias("ahead"))
    if not steps:
        return start

    def move(state: Column, step: Column) -> Column:
        gain = F.aggregate(F.zip_with(membership, step, lambda m, g: m * F.coalesce(g, F.lit(0.0))), F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0)))
        now = F.greatest(F.lit(floor), state["ahead"] + gain)
        return F.struct(now.alias("now"), (now + F.element_at(step, -1) * (now - state["now"])).alias("ahead"))

    # one literal: an expression of thousands of numbers takes longer to plan than a round to run
    table = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    return F.aggregate(table, start, move)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], floor: float = 0.0, budget: float = 1.0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``membership`` (array, domains in alphabetical order), ``rate``, ``copies`` and ``gap``.

    ``rate`` is how often a document should be read on average, at least
    ``floor``; ``copies`` is a whole number with that average, drawn by a hash of
    the doc_id.  ``gap``, the same in all rows, is what each domain lacks of its wanted
    share of tokens with these rates.  ``labelled`` has rows (text, domain).  ``targets`` gives the wanted
    share of tokens per domain; domains it does not name get 0, domains without
    labelled rows are left out, and the rest is scaled to ``budget``, the wanted
    tokens relative to those of ``docs``.  With a floor of 1 and a budget above 1,
    every document stays and scarce domains are repeated.  Without any usable
    domain every rate is 1 (or ``floor``) and memberships are empty.  Tokens are
    counted as words; null texts count as empty.
    """
    model = fit_domains(labelled)
    wanted = {d: max(0.0, targets.get(d, 0.0)) for d in model}
    total = sum(wanted.values())
    text = F.coalesce("text", F.lit(""))
    words = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    counted = docs.select("doc_id", "text", words.alias("tokens"))
    if total:
        rated = cut_lineage(memberships(counted, model, ["doc_id", "tokens"]))
        groups = rated.groupBy("membership").agg(F.sum("tokens").alias("tokens")).repartition(8)
        steps, gap = fit_rates(cut_lineage(groups), [budget * w / total for w in wanted.values()], floor)
    else:
        rated, steps = counted.select("doc_id", F.array().cast("array<double>").alias("membership")), []
        gap = []
    rated = rated.withColumn("rate", rate(F.col("membership"), steps, floor)["now"])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return rated.select("doc_id", "membership", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"), F.array(*map(F.lit, gap)).cast("array<double>").alias("gap"))
