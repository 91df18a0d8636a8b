"""Signature rules that recognise software and content licenses.

Rules are regular expressions over a text's words in lower case with one space
between them, so ``version 2.0`` reads ``version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple

#: License names: label, a part that every match contains, the name, and its versions.
NAMES = [
    ("0bsd", "bsd", "0bsd|(?:bsd )?zero clause bsd(?: licen[sc]e)?", ()),
    ("afl", "academic", "academic free licen[sc]e", ("2.1", "3.0")),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1.0", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1.0", "3.0")),
    ("apache", "apache", "apache(?: software)? licen[sc]e", ("1.0", "1.1", "2.0")),
    ("artistic", "artistic", "(?:perl )?artistic licen[sc]e", ("1.0", "2.0")),
    ("beerware", "beer", "beer ?ware licen[sc]e", ()),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", ()),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", ()),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)(?: licen[sc]e)?", ()),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?", ()),
    ("bsl", "boost", "boost software licen[sc]e", ("1.0",)),
    ("busl", "business", "business source licen[sc]e", ("1.1",)),
    ("cc-by", "cc by", "cc by", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "attribution", "creative commons attribution(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "cc by nc", "cc by nc", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "deriv", "creative commons attribution non ?commercial no ?deriv(?:s|atives)(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "alike", "creative commons attribution non ?commercial share ?alike(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "cc by nd", "cc by nd", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "deriv", "creative commons attribution no ?deriv(?:s|atives)(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "cc by sa", "cc by sa", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "alike", "creative commons attribution share ?alike(?: licen[sc]e)?", ("2.0", "2.5", "3.0", "4.0")),
    ("cc0", "cc0", "(?:creative commons )?cc0", ("1.0",)),
    ("cc0", "zero", "creative commons zero", ("1.0",)),
    ("cddl", "distribution", "common development and distribution licen[sc]e", ("1.0", "1.1")),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[sc]e)?", ("1.0", "2.0", "2.1")),
    ("cpl", "common public", "common public licen[sc]e", ("1.0",)),
    ("ecl", "educational", "educational community licen[sc]e", ("1.0", "2.0")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1.0", "2.0")),
    ("eupl", "european", "european union public licen[sc]e", ("1.0", "1.1", "1.2")),
    ("fdl", "documentation", "(?:gnu )?free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("gpl", "general public", "(?:gnu )?general public licen[sc]e", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("isc", "isc", "isc licen[sc]e", ()),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", ("2.1", "3.0")),
    ("lgpl", "library", "(?:gnu )?library general public licen[sc]e", ("2.0",)),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("lppl", "latex", "latex project public licen[sc]e", ("1.0", "1.1", "1.2", "1.3")),
    ("mit", "mit", "(?:the )?(?:mit|expat|mit x11) licen[sc]e", ()),
    ("mit-0", "attribution", "mit no attribution(?: licen[sc]e)?", ()),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ()),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", ()),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source licen[sc]e", ()),
    ("odbl", "database", "(?:odc )?open database licen[sc]e", ("1.0",)),
    ("odc-by", "open data", "open data commons attribution licen[sc]e", ("1.0",)),
    ("ofl", "font", "(?:sil )?open font licen[sc]e", ("1.0", "1.1")),
    ("openrail", "responsible", "(?:open )?responsible ai licen[sc]e", ()),
    ("osl", "open software", "open software licen[sc]e", ("1.0", "2.0", "2.1", "3.0")),
    ("php", "php", "php licen[sc]e", ("3.0", "3.01")),
    ("postgresql", "postgresql", "postgresql licen[sc]e", ()),
    ("psf", "python", "python software foundation licen[sc]e", ("2.0",)),
    ("sspl", "server side", "server side public licen[sc]e", ("1.0",)),
    ("unlicense", "unlicen", "(?:the )?unlicen[sc]e", ()),
    ("upl", "universal", "universal permissive licen[sc]e", ("1.0",)),
    ("vim", "vim", "vim licen[sc]e", ()),
    ("wtfpl", "wtfpl", "wtfpl", ("2.0",)),
    ("zlib", "zlib", "(?:zlib|zlib libpng) licen[sc]e", ()),
    ("zpl", "zope", "zope public licen[sc]e", ("1.1", "2.0", "2.1")),
]

#: Sentences of the license texts themselves: label, a part that every match contains, the sentence.
SENTENCES = [
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the licen[sc]e"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification(?: are permitted)?"),
    ("bsd-3-clause", "endorse", "neither the names? of (?:[^ ]+ ){1,15}?may be used to endorse or promote products"),
    ("gpl", "redistribute", "this (?:program|file|software) is free software you can redistribute it and or modify it"),
    ("isc", "permission", "permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("proprietary", "reserved", "all rights reserved(?: worldwide)?"),
    ("proprietary", "redistribut", "may not be (?:copied|reproduced|redistributed) (?:[^ ]+ ){0,6}?without (?:[^ ]+ ){0,4}?permission"),
    ("public-domain", "domain", "(?:released|dedicated|placed) (?:in|in to|into|to) the public domain"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty"),
]

#: Words or parts of words, one of which a text must hold before any rule is tried.
GATE = ("licen", "gpl", "bsd", "cc by", "cc-by", "cc0", "cecill", "wtfpl", "creative", "perl", "permission", "redistribut", "endorse", "reserved", "domain", "warranty", "mit no")

#: Ways to state a license: the form, and how sure it makes that the license applies to the text.
FORMS = [
    (r"spdx licen[sc]e identifier (?:{0})", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available|provided|covered) (?:[^ ]+ ){{0,3}}?under (?:the )?(?:terms of )?(?:the )?(?:{0})", 0.95),
    (r"(?:{0})", 0.6),
]

SENTENCE_WEIGHT = 0.9


class Rule(NamedTuple):
    """One signature; of rules that match the same words, the one with the lowest ``place`` counts."""

    place: int
    keyword: str
    pattern: str
    label: str
    weight: float
    always: bool = False  # reported even within a longer match


def _version(number: str) -> str:
    major, minor = number.split(".")
    tail = f" {minor}" if minor != "0" else "(?: 0)?"
    return f"(?: (?:international|unported|generic))?(?: as published by the free software foundation)?(?: either)? (?:version |v |v)?{major}{tail}"


def license_rules() -> list[Rule]:
    """All rules in order: sure forms before bare names, and names with a version before those without."""
    rules = []
    for form, weight in FORMS:
        for versioned in (True, False):
            for label, keyword, name, versions in NAMES:
                for version in versions if versioned else [None]:
                    pattern = form.format(f"(?:{name}){_version(version)}" if version else name)
                    rules.append((keyword, pattern, f"{label}-{version}" if version else label, weight))
    rules += [(keyword, sentence, label, SENTENCE_WEIGHT) for label, keyword, sentence in SENTENCES]
    return [Rule(i, *rule) for i, rule in enumerate(rules)]


def phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """Rules for plain phrases (phrase to label), each reported wherever its words stand."""
    return [Rule(-1, phrase, phrase, label, 0.5, True) for phrase, label in phrases.items()]
