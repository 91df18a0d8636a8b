"""What the ready-made jobs return on small made-up tables, worked out anew in plain Python."""

import hashlib
import math
import random
import re
import struct
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordsift.llm import queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def tables(spark, monkeypatch):
    """Tables by name, served in place of a folder of files."""
    held = {}

    class Folder:
        def __init__(self, *_):
            pass

        def read(self, name):
            return held[name]

    monkeypatch.setattr(queries, "Tables", Folder)
    monkeypatch.setattr(corpus_pipeline, "Tables", Folder)
    return held


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_transcript_digests(spark):
    turns = [(1, 0, "user", "Hi [INST]"), (1, 1, "assistant", "A\\</s>"), (1, 2, "assistant", None), (2, 0, None, "x"), (3, 1, "assistant", "é😀")]
    got = {r.conv_id: r for r in queries.transcript_digests(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        wanted = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
        assert tuple(got[conv])[1:5] == wanted
        assert got[conv].formatted_chars > sum(len(t) for _, t in own)


def test_scores_hold_out_a_fifth(spark, tables):
    random.seed(1)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "der", "sto", "pim", "gas", "nel")]
    docs = [(i, " ".join([*random.choices(words, k=40), "gromp" if i % 3 == 0 else "fine"]), "en", "a", 0) for i in range(600)]
    tables["documents"] = spark.createDataFrame([*docs, (900, None, None, None, None), (901, "", "en", "a", 0)], DOCS)
    tables["labels"] = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, quality int, toxic int")
    rows = queries.toxicity_scores(spark, "").collect()
    assert len(rows) == 602
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) == int(r.doc_id < 900 and r.doc_id % 3 == 0)


def test_exact_copies(spark, tables):
    texts = {1: "a  b", 2: "a\n\tb", 3: None, 4: "", 5: "a b", 6: " a b"}
    tables["documents"] = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCS)
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts.items()}
    for r in queries.exact_copies(spark, "").collect():
        same = [i for i in plain if plain[i] == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(same), len(same), r.doc_id == min(same), sha(plain[r.doc_id]))


def test_nearest_embeddings(spark, tables):
    vectors = {0: [0.5, -0.001], 1: [0.25, 1.0], 2: [-0.7, 0.3], 50: [0.9, 0.9], 51: None, 52: [1.0, None], 53: [math.nan, 1.0], 54: [math.inf, 0.0], 100: [0.0, 0.0]}
    tables["embeddings"] = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    whole = {i: [math.floor(256 * x) for x in spark_floats(v)] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    wanted = []
    for q in (0, 50, 100):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        wanted += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:5])]
    assert sorted(tuple(r)[:4] for r in queries.nearest_embeddings(spark, "").collect()) == wanted


def spark_floats(values):
    """Numbers as single precision stores them."""
    return [struct.unpack("f", struct.pack("f", x))[0] for x in values]


def test_personal_data(spark, tables):
    # made-up addresses and numbers
    texts = {1: "mail a.b@c.org, call +1 (202) 555-0148", 2: None, 3: "é 10.0.0.1 and 4111 1111 1111 1111", 4: ""}
    tables["documents"] = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCS)
    got = {r.doc_id: r for r in queries.personal_data(spark, "").collect()}
    base = {1: "email:5:14,phone:21:38", 2: "", 3: "ip:2:10,card:15:34", 4: ""}
    assert {i: r.base_sha256 for i, r in got.items()} == {i: sha(s) for i, s in base.items()}
    assert {i: r.spans for i, r in got.items()} == base
    assert [(got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) for i in (1, 2, 3)] == [(1, 0, 0, 1), (0, 0, 0, 0), (0, 1, 1, 0)]


def test_stages_of_the_pipeline(spark, tables):
    words = [f"word{i}" for i in range(60)]
    random.seed(2)
    common = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "der", "sto", "pim", "gas", "nel")]
    texts = {i: " ".join([*random.choices(common, k=40), "gromp" if i % 4 == 0 else "fine"]) for i in range(200)}
    texts |= {300: " ".join(words), 301: "  ".join(words), 302: " ".join([*words, "more"]), 303: None, 304: ""}
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in texts.items()], DOCS)
    tables["labels"] = spark.createDataFrame([(i, i % 2, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int")

    def ids(df):
        return sorted(r.doc_id for r in df.collect())

    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, "")
    assert ids(clean) == [i for i in texts if i >= 200 or i % 4]
    single = stages["exact copies"](spark, clean, "")
    assert ids(single) == [i for i in ids(clean) if i not in (301, 304)]
    apart = stages["near copies"](spark, single, "")
    assert ids(apart) == [i for i in ids(single) if i != 302]
    mixed = stages["mixing"](spark, apart, "")
    assert sorted(set(ids(mixed))) == ids(apart)
    assert clean.columns == single.columns == apart.columns == mixed.columns == docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.where(F.lit(False)), "").count() == 0, name
