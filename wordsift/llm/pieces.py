"""SentencePiece encoding and decoding with a batched Viterbi search.

For a byte-pair vocabulary, the encoding of every beginning of a word has
exactly one possible last piece: the one that merging would keep apart from the
piece before it.  So one forward pass over a word's characters finds the
encoding, with a back-pointer per position.  All distinct words of equal length
advance together as rows of numpy arrays: hashes of their substrings probe the
sorted hashes of the pieces, and the best admissible piece length per position
is stored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wordsift.llm.batches import list_array, text_slices, texts_of

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(44)
_NEVER = np.int64(1 << 40)

#: Rows whose pieces are put together at once.
DECODED_ROWS = 1000


@dataclass
class Vocabulary:
    """Arrays over piece ids, with one more id for characters that no piece covers."""

    pieces: list[str]
    byte_ids: np.ndarray  # piece id of each byte
    keys: np.ndarray  # sorted hashes of the pieces that texts can hold
    key_ids: np.ndarray
    length: np.ndarray
    made: np.ndarray  # when merging makes a piece: 0 for characters, else its rank; always even
    left: np.ndarray  # the two pieces it is merged from, or -1
    right: np.ndarray
    pairs: np.ndarray  # sorted left * size + right of all pairs that merge
    pair_made: np.ndarray
    breaks: str  # characters that merge with nothing

    @property
    def unknown(self) -> int:
        return len(self.pieces)


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(_BASE) + ord(c) + 1) % (1 << 64)
    return value


def _merge(text: str, ids: dict[str, int], made: np.ndarray) -> list[str]:
    """The pieces of ``text`` just before its last merge."""
    parts = list(text)
    while len(parts) > 2:
        options = [(made[ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in ids]
        if not options:
            break
        k = min(options)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The tables for a byte-pair model file with byte fallback and no text normalisation, read by Spark from any store."""
    content = spark.read.format("binaryFile").load(path).select("content").first()[0]
    model = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
    size = model.vocab_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ids = {pieces[i]: i for i in plain}
    made = np.zeros(size + 1, np.int64)
    merged = sorted((i for i in plain if len(pieces[i]) > 1), key=lambda i: -model.get_score(i))
    made[merged] = 2 * np.arange(1, len(merged) + 1)
    left, right = np.full(size + 1, -1), np.full(size + 1, -1)
    usable = {i for i in plain if len(pieces[i]) == 1}
    pairs = {}
    for i in merged:
        for k in range(1, len(pieces[i])):
            a, b = ids.get(pieces[i][:k]), ids.get(pieces[i][k:])
            if a is not None and b is not None:
                pairs[a * (size + 1) + b] = made[i]
        parts = _merge(pieces[i], ids, made)
        if len(parts) == 2 and all(p in ids for p in parts):
            left[i], right[i] = ids[parts[0]], ids[parts[1]]
            usable.add(i)
    found = sorted((_hash(pieces[i]), i) for i in usable)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    for i in byte_ids:
        pieces[i] = chr(int(pieces[i][3:5], 16)) if int(pieces[i][3:5], 16) < 128 else chr(0xDC00 + int(pieces[i][3:5], 16))
    for i in range(size):
        if model.is_control(i) or model.is_unknown(i):
            pieces[i] = ""
    used = set("".join(pieces[i] for i in merged))
    order = np.array(sorted(pairs), np.int64)
    return Vocabulary(
        pieces=pieces, byte_ids=byte_ids, keys=np.array([h for h, _ in found], np.uint64), key_ids=np.array([i for _, i in found]),
        length=np.array([len(p) for p in pieces] + [1]), made=made, left=left, right=right, pairs=order,
        pair_made=np.array([pairs[k] for k in order.tolist()], np.int64), breaks="".join(c for c in "\n\t\r|" if c not in used),
    )


class Encoder:
    """Encodes texts word by word and remembers the words' pieces, up to a fixed number of words."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 500_000):
        self.v = vocabulary
        self.limit = limit
        b = re.escape(vocabulary.breaks)
        self.split = re.compile(f"{SPACE}*[^{SPACE}{b}]+|{SPACE}+|[{b}]" if b else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.longest = int(vocabulary.length[vocabulary.key_ids].max())
        self.may_be_piece = np.zeros(1 << 20, bool)  # by a hash's top bits; spares most searches
        self.may_be_piece[(vocabulary.keys >> _TOP).astype(np.int64)] = True
        self.known_pairs = np.full(1 << 20, -1, np.int64)
        self.known_apart = np.zeros(1 << 20, bool)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.flat, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets per text and flat piece ids."""
        if len(self.words) > self.limit:
            self._forget()
        split = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        known, words = self.words, [w for s in split for w in s]
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            self._learn(new)
        index = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        ends = np.cumsum([0, *map(len, split)])
        sizes = self.size[index]
        total = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(self.start[index] - total[:-1], sizes) + np.arange(total[-1])
        return total[ends], self.flat[where]

    def _learn(self, words: list[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        sizes, flats = [], []
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for same in np.split(order, cuts):
            length = int(lengths[same[0]])
            step = max(1, 400_000 // length)  # bounds the arrays for long words
            for k in range(0, len(same), step):
                size, flat = self._viterbi("".join(words[i] for i in same[k : k + step]), length)
                sizes.append(size)
                flats.append(flat)
        size = np.concatenate(sizes)
        start = len(self.flat) + np.cumsum(size) - size
        first = len(self.words)
        self.words.update(zip((words[i] for i in order), range(first, first + len(words)), strict=True))
        self.flat = np.concatenate([self.flat, *flats])
        self.size, self.start = np.concatenate([self.size, size]), np.concatenate([self.start, start])

    def _viterbi(self, joined: str, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of equally long words given as one string: how many per word, and all of them."""
        v = self.v
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64).reshape(-1, length) + np.uint64(1)
        n, most = len(codes), min(length, self.longest)
        found = np.full((most, n, length), -1, np.int64)  # piece by length - 1, word and end
        value = np.zeros((n, length), np.uint64)
        for k in range(most):
            value = value[:, : length - k] * _BASE + codes[:, k:]
            word, start = np.nonzero(self.may_be_piece[(value >> _TOP).astype(np.int64)])
            keys = value[word, start]
            at = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
            found[k, word, start + k] = np.where(v.keys[at] == keys, v.key_ids[at], -1)
        found[0][found[0] < 0] = v.unknown
        last = np.full((n, length + 1), -1, np.int64)  # the last piece of each beginning
        for end in range(1, length + 1):
            here = min(end, most)
            pieces = found[:here, :, end - 1]
            k, word = np.nonzero(pieces >= 0)
            piece, before = pieces[k, word], last[word, end - 1 - k]
            fits = (end - 1 - k == 0) | ((before >= 0) & self._apart(before, piece))
            best = np.zeros(n, np.int64)
            np.maximum.at(best, word[fits], k[fits] + 1)
            last[:, end] = pieces[best - 1, np.arange(n)]
        out, at, rows = np.full((n, length), -1, np.int64), np.full(n, length), np.arange(n)
        for column in range(length - 1, -1, -1):
            piece = last[rows, at]
            out[rows, column] = piece
            at = at - v.length[piece]
            rows, at = rows[at > 0], at[at > 0]
            if not len(rows):
                break
        size, flat = (out >= 0).sum(1), out[out >= 0]
        if (flat == v.unknown).any():
            return self._bytes(codes, size, flat)
        return size, flat.astype(np.int32)

    def _bytes(self, codes: np.ndarray, size: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown characters by the pieces of their UTF-8 bytes."""
        v = self.v
        word = np.repeat(np.arange(len(size)), size)
        at = np.cumsum(v.length[flat]) - v.length[flat]  # words are equally long, so this runs through all codes
        unknown = flat == v.unknown
        encoded = [chr(c - 1).encode("utf-8", "replace") for c in codes.reshape(-1)[at[unknown]].tolist()]
        repeats = np.ones(len(flat), np.int64)
        repeats[unknown] = [len(e) for e in encoded]
        out = np.repeat(flat, repeats)
        out[np.repeat(unknown, repeats)] = v.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return np.bincount(np.repeat(word, repeats), minlength=len(size)), out.astype(np.int32)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps two neighbouring pieces apart; answers are remembered by a hash of the pair."""
        pair = left * (self.v.unknown + 1) + right
        slot = (pair * 0x9E3779B1 >> 7) & (len(self.known_pairs) - 1)
        answer = self.known_apart[slot]
        missing = np.flatnonzero(self.known_pairs[slot] != pair)
        if len(missing):
            answer[missing] = self._never_merge(left[missing], right[missing])
            self.known_pairs[slot[missing]] = pair[missing]
            # of pairs that share a slot, the one that was stored keeps its own answer
            stored = missing[self.known_pairs[slot[missing]] == pair[missing]]
            self.known_apart[slot[stored]] = answer[stored]
        return answer

    def _never_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Take both pieces apart in reverse order; at no time may the two facing parts merge before either grows."""
        v, result = self.v, np.ones(len(left), bool)
        rows, a, b = np.arange(len(left)), left.copy(), right.copy()
        grows = np.full(len(left), _NEVER)  # when the younger of the facing parts grows
        while len(rows):
            pair = a * (v.unknown + 1) + b
            at = np.minimum(np.searchsorted(v.pairs, pair), len(v.pairs) - 1)
            merges = (v.pairs[at] == pair) & (v.pair_made[at] < grows)
            result[rows[merges]] = False
            from_left = v.made[a] > v.made[b]
            # of equal merges the left one comes first, so a tie with the right side's growth goes to the pair
            grows = np.where(from_left, v.made[a], v.made[b] + 1)
            more = ~merges & ((v.made[a] > 0) | (v.made[b] > 0))
            a, b = np.where(from_left, v.right[a], a), np.where(from_left, b, v.left[b])
            rows, a, b, grows = rows[more], a[more], b[more], grows[more]
        return result


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of each whole ``text``; a column of that name is replaced.

    Null and empty texts give an empty array.  As in the format itself, a space
    is put before the text, and the character used for spaces reads as a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [c for c in docs.columns if c != "pieces"]
    kept = docs.select(*[f"`{c}`" for c in names])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in text_slices(batches, max_bytes=2_000_000):
            offsets, ids = encoder.encode(texts_of(part))
            yield pa.RecordBatch.from_arrays([*part.columns, list_array(offsets, ids, pa.int32())], names=[*names, "pieces"])

    return kept.mapInArrow(encoded, StructType([*kept.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode_ids(ids: pa.ListArray, pieces: pa.BinaryArray) -> pa.StringArray:
    """The text of each list of piece ids; bytes that form no character become replacement characters."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    joined = pc.binary_join(list_array(offsets, pieces.take(ids.flatten()), pieces.type), b"")
    joined = pc.replace_substring_regex(joined, r"\A ", "", max_replacements=1)
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:  # some text is not valid UTF-8
        return pa.array([text.decode("utf-8", "replace") for text in joined.to_pylist()], pa.string())


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``pieces``; null and empty arrays give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast([p.replace(SPACE, " ").encode("utf-8", "surrogateescape") for p in vocabulary.pieces])
    names = [c for c in encoded.columns if c != "decoded"]
    kept = encoded.select(*[f"`{c}`" for c in names])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                texts = decode_ids(part.column(names.index("pieces")), pieces)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*names, "decoded"])

    return kept.mapInArrow(decoded, StructType([*kept.schema, StructField("decoded", StringType())]))
