"""Licenses named or quoted in texts, found by ordered signature rules.

Texts without any word that licenses use are passed over.  For the others, each
rule whose keyword occurs is searched over the text's words.  Where detections
lie within one another, the longest stays: ``lesser general public license`` is
not also ``general public license``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordsift.llm.license_rules import GATE, Rule, license_rules

#: What stands between words: a word is a run of letters, digits and characters beyond ASCII.
_BETWEEN = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"

_RULES = "array<struct<place:int,keyword:string,pattern:string,label:string,weight:double,always:boolean>>"
_PLACES = "array<struct<start:int,end:int,place:int,label:string,weight:double,always:boolean>>"


def count_words(text: Column) -> Column:
    """How many words a text has; null has none."""
    pieces = F.split(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), _BETWEEN, -1)  # an empty piece at either end
    return (F.size(pieces) - 2).cast("bigint")


def words_only(text: Column) -> Column:
    """The words of a text with A-Z in lower case, each with a space before it and one after the last."""
    small = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), small, F.lit(" ")), _BETWEEN, " ")


def _places(marked: Column, rule: Column) -> Column:
    """Where a rule matched, from the words with its matches set between two marks."""
    words = F.split(F.substr(marked, F.lit(2)), " ")
    starts = F.array_compact(F.transform(words, lambda w, i: F.when(w.startswith("\x01"), i)))
    ends = F.array_compact(F.transform(words, lambda w, i: F.when(w.endswith("\x02"), i + 1)))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"), *[rule[c].alias(c) for c in ("place", "label", "weight", "always")])
    )


def _outermost(places: Column) -> Column:
    """Detections that lie within no other, and those always reported, in order of their start."""
    ordered = F.array_sort(
        places,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
        .when(a["end"] != b["end"], b["end"] - a["end"])
        .otherwise(a["place"] - b["place"]),
    )
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(_PLACES).alias("found"))

    def add(state: Column, place: Column) -> Column:
        outer = ~place["always"] & (place["end"] > state["reach"])
        found = F.when(outer | place["always"], F.concat(state["found"], F.array(place))).otherwise(state["found"])
        return F.struct(F.when(outer, place["end"]).otherwise(state["reach"]).alias("reach"), found.alias("found"))

    return F.aggregate(ordered, start, add, lambda state: state["found"])


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, gate: Sequence[str] = GATE) -> DataFrame:
    """``docs`` with ``licenses``, the detections in each whole ``text``.

    Each has its first word (``start``, from 0), the word after its last
    (``end``), ``label``, ``weight`` (how sure it is) and ``always`` (see
    :class:`~wordsift.llm.license_rules.Rule`).  No row moves between tasks.

    Null and empty texts have no detections.  Repeated rows and rows with a null
    doc_id are scanned like all others.  A column named ``licenses`` is replaced.
    """
    chosen = license_rules() if rules is None else rules
    rule_table = F.from_json(F.lit(json.dumps([r._asdict() for r in chosen])), _RULES)
    names = [c for c in docs.columns if c != "licenses"]
    kept = docs.select(*[f"`{c}`" for c in names])

    small = F.lower("text")
    mentioned = F.lit(False)
    for part in gate:
        mentioned = mentioned | F.contains(small, F.lit(part))
    words = F.when(mentioned, words_only(F.col("text")))

    def marked(rule: Column) -> Column:
        around = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
        return F.struct(rule.alias("rule"), F.regexp_replace(F.col("_words"), around, F.lit("\x01$0\x02")).alias("text"))

    tried = F.transform(F.filter(rule_table, lambda r: F.contains(F.col("_words"), r["keyword"])), marked)
    matches = F.filter(tried, lambda m: F.contains(m["text"], F.lit("\x01")))
    places = F.flatten(F.transform(matches, lambda m: _places(m["text"], m["rule"])))
    found = kept.withColumn("_words", words).withColumn("_places", places)
    none = F.array().cast(_PLACES)
    return found.select(*[f"`{c}`" for c in names], F.coalesce(_outermost(F.col("_places")), none).alias("licenses"))
