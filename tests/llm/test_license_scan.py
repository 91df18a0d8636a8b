"""License detections against a plain search for phrases, and on texts with known licenses."""

import random
import re

import pytest

from wordsift.llm import queries
from wordsift.llm.license_rules import GATE, license_rules, phrase_rules
from wordsift.llm.license_scan import count_words, scan_licenses

DOCS = "doc_id bigint, text string, licenses string"

# Made-up notices, as authors write them.
KNOWN = {
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc-4.0"},
    "Released under the MIT\nLicense.": {"mit"},
    "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2.0"},
    "# SPDX-License-Identifier: LGPL-2.1": {"lgpl-2.1"},
    "GNU Lesser General Public Licence v3": {"lgpl-3.0"},
    "Neither the name of the owner nor the names of others may be used to endorse or promote products": {"bsd-3-clause"},
    "Creative Commons Attribution-ShareAlike 4.0, or the Mozilla Public License": {"cc-by-sa-4.0", "mpl"},
    "She has a licence to drive; permission granted with no license.": set(),
    "mit der Lizenz": set(),
}


def test_known_notices(spark):
    data = [(i, text, "x") for i, text in enumerate(KNOWN)]
    got = {r.doc_id: {p.label for p in r.licenses} for r in scan_licenses(spark.createDataFrame(data, DOCS)).collect()}
    assert got == {i: labels for i, labels in enumerate(KNOWN.values())}


def test_every_rule_can_be_reached():
    rules = license_rules()
    assert len(rules) > 300 and len({r.place for r in rules}) == len(rules)
    for rule in rules:
        re.compile(rule.pattern)
        assert rule.keyword == rule.keyword.lower()
        assert any(part in rule.pattern for part in GATE), rule


def test_phrases_equal_a_plain_search(spark, monkeypatch):
    random.seed(8)
    parts = ["MIT", "License", "mit", "license", "apache", "general", "Public", "gnu", "lesser", "é", "2", ",", "-", "\n", "LİCENSE", "version", "x" * 40]
    data = [(i, " ".join(random.choices(parts, k=random.randint(0, 40))), None) for i in range(400)]
    data += [(500, None, "x"), (501, "", "x"), (501, "", "x"), (None, "MIT License", "x"), (502, " ,. ", ""), (503, "a MIT license " * 3000, "")]
    table = spark.createDataFrame(data, DOCS)

    class Folder:
        def __init__(self, *_):
            pass

        def read(self, _):
            return table

    monkeypatch.setattr(queries, "Tables", Folder)
    wanted = []
    for i, text, _ in data:
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        places = []
        for phrase, label in queries.LICENSE_PHRASES.items():
            p = phrase.split()
            places += [(k, label) for k in range(len(words)) if words[k : k + len(p)] == p]
        starts = [k for k, _ in places]
        wanted.append((i, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    rows = queries.license_mentions(spark, "").collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted(wanted, key=str)
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize("rules", [None, phrase_rules({"open data": "open"})])
def test_empty_table(spark, rules):
    assert scan_licenses(spark.createDataFrame([], DOCS), rules, GATE).count() == 0
    assert spark.createDataFrame([], DOCS).select(count_words("text")).count() == 0
