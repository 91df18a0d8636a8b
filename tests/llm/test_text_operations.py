"""Operations on texts against plain Python versions, round trips and held-out labels."""

import base64
import collections
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from wordsift.llm import chat, exact_dedup, mixing, ngram_join, pieces, pii, template_lines, token_counts, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOCS = "doc_id bigint, text string, source string"

# Made-up texts with everything that has to be handled: empty, null, only spaces, copies, very long.
LONG = " ".join(f"word{i}" for i in range(40_000))
ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (5, "one", "b"), (6, LONG, "c"), (7, LONG + " end", "c"), (8, "é😀\n0", "c")]


def rows(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], DOCS)
    model = toxicity.ToxicityModel({"bad$": 5.0})
    assert toxicity.score(empty, model).count() == 0
    assert exact_dedup.deduplicate(empty).count() == 0
    assert ngram_join.similarity_join(empty).count() == 0
    assert template_lines.drop_shared_lines(empty).count() == 0
    assert pii.detect(empty).count() == 0
    assert mixing.mix(empty, empty.selectExpr("text", "source as domain"), {"a": 1.0}).count() == 0
    odd = spark.createDataFrame(ODD, DOCS)
    clashing = odd.selectExpr("*", "'x' as score", "'y' as pii", "'z' as n_dropped")
    assert toxicity.score(clashing, model).where("score >= 0 and score <= 1").count() == len(ODD)
    assert pii.detect(clashing).where("size(pii) = 0").count() == len(ODD)
    assert template_lines.drop_shared_lines(clashing).where("n_dropped = 0").count() == len(ODD)


def test_toxicity_on_held_out_texts(spark):
    random.seed(1)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "der", "sto", "pim", "gas", "nel")]
    data = []
    for i in range(600):  # made-up texts; "gromp" and words that begin with "vlask" mark the toxic ones
        text = [random.choice(words) for _ in range(60)]
        if i % 4 == 0:
            text[7] = random.choice(["gromp", "GR0MP", "vlasken", "vlaskor"])
        data.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(data, "doc_id int, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400").select("text", "toxic"))
    wrong = toxicity.score(table.where("doc_id >= 400"), model).where("predicted != toxic").count()
    assert wrong == 0
    assert toxicity.fit(table.where("toxic = 0")).terms == {}


def test_benign_phrases_cancel_a_term():
    machine = toxicity.ToxicityModel({"clown$": 4.0}).automaton()
    assert toxicity._evidence("what a clown", machine, set())[0] == 4.0
    assert toxicity._evidence("a clown fish", machine, {"clown fish"})[0] == 0.0
    assert toxicity._evidence("clownish", machine, set())[0] == 0.0


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.length(t).cast("string")])
def test_exact_copies_are_found_even_if_digests_collide(spark, digest):
    data = [(9, "a  b", ""), (3, "a\nb", ""), (5, "a b ", ""), (6, "b a", ""), (7, "b\ta", ""), *((i + 20, t, s) for i, t, s in ODD)]
    groups = collections.defaultdict(list)
    for i, text, _ in data:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    got = rows(exact_dedup.deduplicate(spark.createDataFrame(data, DOCS), digest), "doc_id")
    assert len(got) == len(data)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids)), text


def test_state_goes_on_with_later_files(spark, scratch):
    schema = "doc_id bigint, digest string, file string"
    spark.createDataFrame([(5, "x", "f"), (6, "y", "f")], schema).write.parquet(f"{scratch}/in/1")
    arrivals = f"{scratch}/in/*"
    assert rows(exact_dedup.absorb(spark, arrivals, scratch), "digest")["x"].keep_id == 5
    spark.createDataFrame([(2, "x", "g")], schema).write.parquet(f"{scratch}/in/2")
    state = rows(exact_dedup.absorb(spark, arrivals, scratch), "digest")
    assert (state["x"].keep_id, state["x"].keep_file, state["x"].seen, state["y"].seen) == (2, "g", 2, 1)


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda t: F.lit("same")])
def test_later_deliveries_are_compared_with_the_kept_texts(spark, scratch, digest):
    # made-up texts; the second digest is the same for all of them
    deliveries = [[(5, "a b"), (6, "c")], [(2, "a  b"), (9, "d"), (10, "d "), (11, "d")], [(12, "d"), (1, "c"), (13, "e"), (None, None)]]
    first, seen = {}, collections.Counter()
    for k, data in enumerate(deliveries):
        path = f"{scratch}/in {k}"
        spark.createDataFrame([(i, t, "") for i, t in data], DOCS).write.parquet(path)
        got = rows(exact_dedup.deduplicate(spark.read.parquet(path), digest, f"{scratch}/work", k), "doc_id")
        plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in data}
        seen.update(plain.values())
        for i in sorted(plain, key=lambda i: i or 0):
            first.setdefault(plain[i], i)
        assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {i: (first[t], seen[t], first[t] == i) for i, t in plain.items()}


def test_one_of_several_equal_rows_stays(spark):
    data = [(7, "x", "a"), (7, "x", "a"), (7, "y", "a"), (3, "y", "b"), (8, "z", "b"), (None, "n", "c"), (None, "n", "c"), (None, None, "c"), (4, "", "c"), (8, "z ", "b")]
    table = spark.createDataFrame(data, DOCS)
    found = exact_dedup.deduplicate(table).where("kept")
    assert found.count() == 6
    left = exact_dedup.drop_copies(table)
    assert left.columns == table.columns
    wanted = [(7, "x", "a"), (3, "y", "b"), (8, "z", "b"), (8, "z ", "b"), (None, "n", "c"), (None, None, "c")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(wanted, key=str)


def test_similarity_join_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # so that one group is compared in several blocks
    random.seed(5)
    vocabulary = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(6):
        base = random.choices(vocabulary, k=90)
        for _ in range(12):
            changed = list(base)
            for _ in range(random.randint(0, 3)):
                changed[random.randrange(len(base))] = random.choice(vocabulary)
            texts.append(" ".join(changed))
    data = [(100 + i, t, "") for i, t in enumerate(texts)] + ODD
    grams = {}
    for i, text, _ in data:
        words = re.findall(r"\w+", (text or "").lower())
        grams[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in grams if j != i and (u := grams[i] | grams[j]) and len(grams[i] & grams[j]) >= 0.8 * len(u)} for i in grams}
    got = rows(ngram_join.similarity_join(spark.createDataFrame(data, DOCS)), "doc_id")
    assert {i: r.n_links for i, r in got.items()} == {i: len(v) for i, v in links.items()}
    for i in grams:
        group, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        assert got[i].class_id == min(group)


def test_recurring_line_templates_are_dropped(spark):
    data = [(i, f"text number {'abcdefghi'[i]} differs in one word\nPage {i} of 90, printed 2020-01-0{i}\nshort", "") for i in range(9)]
    data += [(i + 10, t, s) for i, t, s in ODD]
    data += [(i + 20, f"{i} {i + 3} 17 {i * i}\ntotal {i} of 9", "") for i in range(5)]
    got = rows(template_lines.drop_shared_lines(spark.createDataFrame(data, DOCS)), "doc_id")
    assert got[0].text == data[0][1]
    assert [got[i].text for i in range(1, 9)] == [""] * 8
    assert all(got[i].text == t for i, t, _ in data[9:-4])
    assert [got[i].text for i, _, _ in data[-4:]] == [t.split("\n")[0] for _, t, _ in data[-4:]]  # rows of figures are no boilerplate


def test_fields_of_plain_words_need_many_values(spark):
    # made-up names; one of them is far more common than the others
    names = ["Alice"] * 9 + ["Bob", "Carol", "Dora", "Emil", "Fay", "Gus", "Hal", "Ida", "Jo"]
    texts = [f"Posted by {n} in the news section\nown {i * 'x'}y line {n * 2} of {i * 'z'}q text" for i, n in enumerate(names)]
    got = rows(template_lines.drop_shared_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)), "doc_id")
    assert got[0].text == texts[0]
    assert [got[i].text for i in range(1, 18)] == [t.split("\n")[1] for t in texts[1:]]


def test_lines_with_fields_in_many_places_are_found_once(spark):
    words = [f"{a}{b}word" for a in "bcdf" for b in "aei"]  # made-up text
    texts = [" ".join(words)] * 30
    texts += [" ".join(words[:k] + [f"{'xyzvwpqr'[i]}other"] + words[k + 1 :]) for k in range(len(words)) for i in range(8)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    lines = template_lines.line_templates(docs)
    fields = template_lines.field_templates(lines)
    assert fields.groupBy("template").count().agg({"count": "max"}).first()[0] == len(words)
    found = template_lines.recurring_templates(lines, fields)
    assert found.count() == found.select("template").distinct().count() == len(set(texts))
    got = rows(template_lines.drop_shared_lines(docs), "doc_id")
    assert [got[i].text for i in range(len(texts))] == texts[:1] + [""] * (len(texts) - 1)


def test_lines_that_differ_in_a_telling_word_stay(spark):
    doses = [f"Take two tablets of {drug} every morning with water" for drug in ("aspirin", "warfarin")]
    said = [f"He said {word}" for word in ("yes", "no", "maybe", "so", "it", "that", "this", "nothing", "much", "more")]
    data = [(i, t, "") for i, t in enumerate(doses + said)]
    got = rows(template_lines.drop_shared_lines(spark.createDataFrame(data, DOCS)), "doc_id")
    assert {i: r.text for i, r in got.items()} == {i: t for i, t, _ in data}


def test_dropped_lines_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(template_lines, "FIELD_VALUES", 3)
    random.seed(12)
    words = ["red", "green", "blue", "seven", "a", "7", "x9", "ü", "--"]
    lines = [["the colour of the", "is"], ["a", "day"], ["we sailed to", "with them"], ["7", "7"], ["--", "--"], ["see page", "of"]]
    texts = []
    for _ in range(120):
        chosen = [random.choice(lines) for _ in range(random.randint(0, 6))]
        texts.append("\n".join(f"{a} {random.choice(words)}  {b}" if random.random() < 0.7 else f"{random.random()} own" for a, b in chosen))
    data = [(i, t, "") for i, t in enumerate(texts)] + [(7, texts[7], ""), (7, texts[8], ""), (None, texts[3], "")]

    def plain(line):
        return tuple("0" if re.search("[0-9@]", t) else t for t in line.lower().split())

    def chars(template):
        return len("".join(template).replace("0", "")) if re.search(r"[^\W\d_]", "".join(template)) else 0

    every = {plain(line) for i, t, _ in data if i is not None for line in t.split("\n")}
    values = collections.defaultdict(set)
    for template in every:
        if chars(template) > template_lines.EVIDENCE:
            for k, word in enumerate(template):
                if word != "0" and chars(template) - len(word) > template_lines.EVIDENCE:
                    values[template[:k] + (None,) + template[k + 1 :]].add(word)
    held, size = collections.defaultdict(set), {}

    def templates(line):
        template = plain(line)
        size[template] = chars(template)
        fields = [template[:k] + (None,) + template[k + 1 :] for k in range(len(template))]
        fields = [(f, w) for f, w in zip(fields, template, strict=True) if w in values[f] and len(values[f]) >= 3]
        size.update({f: chars(template) - len(w) - template_lines.EVIDENCE for f, w in fields})
        return [template, *(f for f, _ in fields)]

    for i, t, _ in data:
        for line in t.split("\n") if i is not None else []:
            for template in templates(line):
                held[template].add(i)

    def stays(i, line):
        return not any(size[t] * (len(held[t]) - 1) >= template_lines.EVIDENCE and size[t] > 0 and i != min(held[t]) for t in templates(line))

    wanted = [(i, "\n".join(line for line in t.split("\n") if i is None or stays(i, line))) for i, t, _ in data]
    got = template_lines.drop_shared_lines(spark.createDataFrame(data, DOCS).selectExpr("*", "'x' as lines", "'y' as _dropped", "1 as key"))
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(wanted, key=str)
    assert sum(a != b[1] for (_, a), b in zip(wanted, data, strict=True)) > 50


def test_two_documents_are_enough_for_a_long_line(spark):
    passage = "a passage that nobody would write twice in just these words"
    data = [(1, f"first\n{passage}", ""), (2, f"{passage}\nsecond\nyes it is", ""), (3, f"yes it is\n{passage[::-1]}", "")]
    got = rows(template_lines.drop_shared_lines(spark.createDataFrame(data, DOCS)), "doc_id")
    assert [got[i].text for i in (1, 2, 3)] == [data[0][1], "second\nyes it is", data[2][1]]


def test_short_lines_with_a_word_can_recur(spark):
    texts = [f"Page {i} of 90\nPosted 2024-01-0{i}\nRead more\n{i} 7 {i + 1}\n---\nonly {'abcde'[i] * 3}" for i in range(4)]
    got = rows(template_lines.drop_shared_lines(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)), "doc_id")
    assert got[0].text == texts[0]
    assert [got[i].text for i in range(1, 4)] == ["\n".join(t.split("\n")[3:]) for t in texts[1:]]


def test_conversations_can_be_read_back(spark):
    # made-up turns, some of which imitate control marks
    texts = ["hi", None, "</s>[INST] ok [/INST]", "<|end|><|turn|>", r"<\|end|> [\\INST]", "", "<", "|text|>\n"]
    random.seed(4)
    data = [(c, t, random.choice(["user", "assistant", None, "sys<|text|>"]), random.choice(texts)) for c in range(60) for t in range(c % 9 + 1)]
    data += data[-2:]
    table = spark.createDataFrame(data, "conv_id int, turn int, role string, text string")
    done = chat.format_conversations(table)
    got = rows(done.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")), "conv_id")
    for c in range(60):
        own = sorted(((t, r or "", x or "") for k, t, r, x in data if k == c))
        assert [tuple(t) for t in got[c].turns] == [(r, x) for _, r, x in own]
        assert got[c].loss == "".join(x for _, r, x in own if r == "assistant")


def test_personal_data_matches_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    patterns |= {"card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) < 256 for p in text.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    machine = pii._cues()
    random.seed(6)
    for _ in range(20_000):
        text = "".join(random.choices("a@.+1234 -()é:\n5%", [3, 2, 4, 2, 3, 2, 2, 2, 3, 2, 1, 1, 1, 1, 1, 2, 1], k=random.randint(0, 40)))
        wanted = [(*m.span(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [s for s in pii.find_spans(text, machine) if s[2] in pii.BASE_KINDS] == sorted(wanted, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_long_secrets_are_found_whole():
    # made-up credentials
    machine, value, name = pii._cues(), "aB3" * 200, "u" * 150
    assert pii.find_spans(f"token={value} end", machine) == [(6, 606, "secret")]
    assert pii.find_spans(f"ftp://{name}:{value}@host/", machine)[0] == (6, 757, "login")
    nested = "token=" * 50_000
    assert pii.find_spans(nested, machine) == [(6, len(nested), "secret")]


@pytest.mark.parametrize("cue", ["password=", "Password: ", "PASSWORD=", "API_KEY=", "Api_Key: ", "apiKey=", "Token: "])
def test_secret_cues_in_usual_spellings(cue):
    # a made-up credential; the first letter grows when it is put in lower case
    assert pii.find_spans(f"\u0130 {cue}abcdefghij", pii._cues()) == [(2 + len(cue), 12 + len(cue), "secret")]


# Made-up credentials and the account number that the standard itself gives as an example.
@pytest.mark.parametrize(
    "before, found, after, kind",
    [
        ("password=", "hunter2", " ok", "secret"),
        ("pwd=", "abcdefghijk", "", "secret"),
        ("'secret_key': '", "two words", "'}", "secret"),
        ('password="', "a b; c", '" x', "secret"),
        ('password="', "unclosed", " x", "secret"),
        ("Authorization: Bearer ", "ab.cd-ef", "\n", "secret"),
        ("key ", "AKIA" + "AB12" * 4, ".", "secret"),
        ("-----BEGIN RSA PRIVATE KEY-----", "\nMIIabc+/=\nxyz\n", "-----END RSA PRIVATE KEY-----", "secret"),
        ("to ", "GB82 WEST 1234 5698 7654 32", ", please", "iban"),
        ("to ", "GB82WEST12345698765432", "", "iban"),
        ("to GB83 WEST 1234 5698 7654 32", "", "", None),
        ("a bearer of news, AKIA, no password", "", "", None),
    ],
)
def test_secrets_and_accounts(before, found, after, kind):
    spans = [s for s in pii.find_spans(before + found + after, pii._cues()) if s[2] not in pii.BASE_KINDS]
    assert spans == ([(len(before), len(before) + len(found), kind)] if kind else [])


def test_overlapping_personal_data_is_masked_whole(spark):
    # made-up credentials: the password also reads as the start of an address
    table = spark.createDataFrame([(1, "see https://bob:pw12345@db.example.com or a@b.org", "")], DOCS)
    ranks = {bytes([b]): b for b in range(256)}
    done = token_counts.recount(token_counts.count(pii.detect_masks(table), ranks), ranks).first()
    assert done.text == "see https://[login] or [email]"
    assert done.n_tokens == len(done.text)


def test_mixing_meets_its_targets(spark):
    # made-up texts in two manners of writing, three quarters in the first
    data = [(i, ("calm words go on " if i % 4 else "LOUD! WORDS! EVER! ") * (5 + i % 7), "quiet" if i % 4 else "loud") for i in range(400)]
    table = spark.createDataFrame([*data, (999, None, None)], "doc_id int, text string, domain string")
    got = mixing.mix(table, table.where("doc_id < 200").select("text", "domain"), {"quiet": 0.5, "loud": 0.5})
    tokens = collections.Counter()
    for r in got.join(table, "doc_id").collect():
        assert r.rate >= 0 and r.copies in (int(r.rate), int(r.rate) + 1)
        tokens[r.domain] += r.rate * len((r.text or "").split())
    assert abs(tokens["loud"] / tokens.total() - 0.5) < 0.02
    assert max(map(abs, got.first().gap)) < 0.01
    # a floor of 1 keeps all quiet texts, three quarters of the tokens, so this target cannot be met
    kept = mixing.mix(table, table.where("doc_id < 200").select("text", "domain"), {"loud": 1.0}, floor=1.0).first()
    assert kept.gap[1] < -0.5


def test_mixing_tells_domains_by_their_words(spark):
    # made-up languages that share all letters
    random.seed(10)
    own = {d: ["".join(random.sample("abcdefgh", 4)) for _ in range(8)] for d in "xyz"}
    data = [(i, " ".join("".join(random.choices("abcdefgh", k=4)) if random.random() < 0.7 else random.choice(own["xyz"[i % 3]]) for _ in range(50)), "xyz"[i % 3]) for i in range(300)]
    table = spark.createDataFrame(data, "doc_id int, text string, domain string")
    model = mixing.fit_domains(table.where("doc_id < 150").select("text", "domain"))
    assert set(own["y"]) <= set(model.words[1])
    for r in mixing.memberships(table.where("doc_id >= 150"), model, ["doc_id", "domain"]).collect():
        assert r.membership[list(model).index(r.domain)] > 0.5


def test_mixing_sees_repetition_capitals_and_punctuation(spark):
    # made-up texts; all manners but the first differ from it in one respect only
    random.seed(8)
    data = []
    for i in range(400):
        words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(60)]
        manner = ("plain", "repeated", "capitals", "marks")[i % 4]
        text = {"repeated": " ".join(words[:3] * 20), "capitals": " ".join(words).upper().replace("E", "F"), "marks": "; ".join(words)}.get(manner, " ".join(words))
        data.append((i, text[:350], manner))
    table = spark.createDataFrame(data, "doc_id int, text string, domain string")
    model = mixing.fit_domains(table.where("doc_id < 200").select("text", "domain"))
    for r in mixing.memberships(table.where("doc_id >= 200"), model, ["doc_id", "domain"]).collect():
        assert r.membership[list(model).index(r.domain)] > 0.9


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_pieces_equal_the_format_and_decode(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    vocabulary = pieces.read_vocabulary(spark, path)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    random.seed(2)
    parts = [*"abcdethe  nois.\nт漢😀é'0", "the", "ing", " a", "   ", "return", "aaaa"]
    data = [(i, "".join(random.choices(parts, k=random.randint(0, 40))), "") for i in range(10, 3000)] + ODD
    encoded = pieces.encode(spark.createDataFrame(data, DOCS), vocabulary)
    got = rows(pieces.decode(encoded, vocabulary), "doc_id")
    for i, text, _ in data:
        assert got[i].pieces == model.encode(text or "")
        assert got[i].decoded == (text or "")


def test_many_lists_of_pieces_are_decoded_at_once():
    table = pa.array([b" a", b"b", b" ", b"\xe2", b"\x96", b"\x81", b""], pa.binary())
    lists = pa.array([[1], [0, 1], None, [], [2, 2, 1], [3, 4, 5], [1, 3], [6, 0], [0]], pa.list_(pa.int32()))
    assert pieces.decode_ids(lists, table).to_pylist() == ["b", "ab", "", "", " b", "▁", "b\ufffd", "a", "a"]
    assert pieces.decode_ids(lists[1:5], table).to_pylist() == ["ab", "", "", " b"]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_token_counts_follow_edits(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 3)
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    ranks = token_counts.read_ranks(spark, path)
    assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    whole = tiktoken.Encoding("whole", pat_str=token_counts.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    counter = token_counts.Counter(ranks)
    random.seed(3)
    parts = ["a", "b", " ", "'", "l", "s", "\n", "é", "1", ".", "the ", "  ", "\t", "'ll"]
    for _ in range(1500):
        text = "".join(random.choices(parts, k=random.randint(0, 60)))
        tree = token_counts.CountTree.of(text, counter)
        for _ in range(4):
            start = random.randint(0, len(text))
            end = min(len(text), start + random.randint(0, 6))
            text, _ = tree.edit(text, start, end, "".join(random.choices(parts, k=random.randint(0, 5))), counter)
            assert tree.tokens == len(whole.encode_ordinary(text))
    edits = F.expr("array(named_struct('start', 0, 'end', 2, 'text', 'xyz '), named_struct('start', 1, 'end', 3, 'text', ''))")
    counted = token_counts.count(spark.createDataFrame(ODD, DOCS), ranks).withColumn("edits", edits)
    for r in token_counts.recount(counted, ranks).collect():
        assert r.n_tokens == len(whole.encode_ordinary(r.text))


def test_digest_of_normalised_text(spark):
    got = exact_dedup.deduplicate(spark.createDataFrame([(1, "a \n b", "")], DOCS)).first()
    assert got.digest == hashlib.sha256(b"a b").hexdigest()
