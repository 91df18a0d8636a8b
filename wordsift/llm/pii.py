"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds cheap cues (at-signs, plus signs, digits, address
schemes, words such as ``password``).  A small parser for each cue then expands
it to the full span and validates it: no pattern is searched over a whole text.

Kinds: ``email``, ``ip``, ``card``, ``phone`` (the base kinds), and ``secret``
(the value after a password, token or key cue, a key known by its first letters, or a
private key), ``login`` (``user:password`` in an address), ``id`` (a grouped national
number such as ``123-45-6789`` after an identifier cue) and ``iban`` (a bank account).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wordsift.llm.batches import text_slices, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret", "login", "id", "iban")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ASSIGNED = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}(["']?)""")
_VALUE = re.compile(r"""[^\s"',;]+""")
_QUOTED = {"'": re.compile(r"[^'\n]+(?=')"), '"': re.compile(r'[^"\n]+(?=")')}
_SCHEME = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?(?:Bearer|bearer|Basic|basic|Token|token)\s{1,3}([^\s"',;]+)""")
_KEY_BLOCK = re.compile(r"[A-Za-z0-9+/=\s]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOGIN = re.compile(r"([^\s/@:]+:[^\s/@]+)@")
_ID = re.compile(r"[^0-9\n]{0,20}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])")

_SECRET_CUES = (
    "password", "passwd", "pwd", "passphrase", "token", "secret", "api_key", "apikey", "apiKey", "ApiKey",
    "access_key", "secret_key", "private_key",
)
#: Keys that begin with the name of their kind, and what follows it.
_KNOWN_KEYS = {"AKIA": r"[A-Z0-9]{16}", "ASIA": r"[A-Z0-9]{16}", "ghp_": r"[A-Za-z0-9]{36}", "xoxb-": r"[A-Za-z0-9-]{10,}", "xoxp-": r"[A-Za-z0-9-]{10,}"}
_KEY_PATTERNS = {k: re.compile(f"{k}{p}(?![A-Za-z0-9])") for k, p in _KNOWN_KEYS.items()}
_ID_CUES = ("SSN", "ssn", "social security", "Social Security")


def _cues() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for words, what in (("@", "email"), ("+", "phone"), ("0123456789", "digit")):
        for w in words:
            machine.add_word(w, (what, 1))
    # each usual spelling is a cue of its own: a text in lower case could have other positions
    secrets = {s for w in _SECRET_CUES for s in (w, w.capitalize(), w.title(), w.upper())}
    schemes = ("authorization", "Authorization", "AUTHORIZATION")
    for words, what in ((secrets, "secret"), (("://",), "login"), (_ID_CUES, "id"), (schemes, "scheme"), (_KNOWN_KEYS, "key"), (("PRIVATE KEY-----",), "block")):
        for w in words:
            machine.add_word(w, (what, len(w)))
    machine.make_automaton()
    return machine


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid_iban(text: str) -> bool:
    """Whether the check digits fit: letters count from 10, the first four characters go last."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str, machine: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Spans as (start, end, kind) in code points, by start and then kind as listed.

    Within a kind, spans are found from left to right and never overlap; text
    that looked like a span but failed its validation is passed over whole.
    """
    found: list[tuple[int, int, str]] = []
    passed = dict.fromkeys(KINDS, 0)  # per kind, the end of what has been looked at

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        passed[kind] = end
        if valid:
            found.append((start, end, kind))

    for last, (cue, length) in machine.iter(text):
        if cue == "digit":
            run_starts = last == 0 or not "0" <= text[last - 1] <= "9"
            if last >= passed["ip"] and (run_starts or last == passed["ip"]) and (m := _IP.match(text, last)):
                take("ip", last, m.end(), all(_at_most_255(p) for p in m[0].split(".")))
            if last >= passed["card"] and (m := _CARD.match(text, last)):
                digits = _digits(m[0])
                take("card", last, m.end(), 14 <= len(digits) <= 19 and _luhn(digits))
            if run_starts and last - 2 >= passed["iban"] and (last < 3 or not text[last - 3].isalnum()) and (m := _IBAN.match(text, max(0, last - 2))):
                take("iban", *m.span(), _valid_iban(m[0]))
        elif cue == "email":
            start = last
            while start > passed["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                take("email", start, m.end(), True)
        elif cue == "phone":
            if last >= passed["phone"] and (m := _PHONE.match(text, last)):
                take("phone", last, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif cue == "secret":
            # a cue within a value is passed over before it expands, or a long value would be read once per cue
            if (m := _ASSIGNED.match(text, last + 1)) and m.end() >= passed[cue]:
                quoted = m[1] and _QUOTED[m[1]].match(text, m.end())
                if m := quoted or _VALUE.match(text, m.end()):
                    take(cue, *m.span(), True)
        elif cue == "scheme":
            if (m := _SCHEME.match(text, last + 1)) and m.start(1) >= passed["secret"]:
                take("secret", *m.span(1), True)
        elif cue == "key":
            start = last + 1 - length
            if start >= passed["secret"] and (start == 0 or not text[start - 1].isalnum()) and (m := _KEY_PATTERNS[text[start : last + 1]].match(text, start)):
                take("secret", *m.span(), True)
        elif cue == "block":
            if last >= passed["secret"] and "-----BEGIN" in text[max(0, last - 40) : last] and (m := _KEY_BLOCK.match(text, last + 1)):
                take("secret", *m.span(), True)
        else:
            pattern = {"login": _LOGIN, "id": _ID}[cue]
            m = pattern.match(text, last + 1)
            if m and m.start(1) >= passed[cue]:
                take(cue, *m.span(1), True)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _at_most_255(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def masks(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Edits (start, end, text) that mask sorted spans; overlapping ones become one edit, named after the first."""
    merged: list[tuple[int, int, str]] = []
    for start, end, kind in spans:
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]), merged[-1][2])
        else:
            merged.append((start, end, f"[{kind}]"))
    return merged


_EDITS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("text", StringType())]))
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())]))


def detect(docs: DataFrame) -> DataFrame:
    """``docs`` (any column but ``pii``) with ``pii``, the spans found in each whole ``text``.

    Null and empty texts have no spans.  Work per text is linear in its length.
    """
    names = [c for c in docs.columns if c != "pii"]
    kept = docs.select(*[f"`{c}`" for c in names])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _cues()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for part in text_slices(batches):
            found = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find_spans(t, machine)] for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], names=[*names, "pii"])

    return kept.mapInArrow(spans, StructType([*kept.schema, StructField("pii", _SPANS)]))


def detect_masks(docs: DataFrame) -> DataFrame:
    """``docs`` (any column but ``edits``) with ``edits``, which mask all personal data in ``text`` and never overlap."""
    names = [c for c in docs.columns if c != "edits"]
    kept = docs.select(*[f"`{c}`" for c in names])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _cues()
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("text", pa.string())]))
        for part in text_slices(batches):
            found = [[dict(zip(("start", "end", "text"), m, strict=True)) for m in masks(find_spans(t, machine))] for t in texts_of(part)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kind)], names=[*names, "edits"])

    return kept.mapInArrow(edits, StructType([*kept.schema, StructField("edits", _EDITS)]))
