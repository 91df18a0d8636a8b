"""The corpus classifier: leave-one-out accuracy on files built here, and labels for unassigned files."""

import random

from wordsift.operators.classifier import classify_files


def test_leave_one_out_accuracy_and_unassigned_files(spark):
    rnd = random.Random(11)
    # Made-up vocabularies: each corpus favours its own words over a shared pool.
    vocab = {
        "newswire": ["market", "minister", "report", "shares", "election"],
        "forum": ["lol", "thread", "reply", "posted", "anyone"],
        "manuals": ["install", "press", "button", "screw", "warranty"],
    }
    shared = ["the", "and", "with", "this", "that"]
    files, lines, line_id = [], [], 0
    file_id = 0
    for corpus, own in vocab.items():
        for _ in range(8):
            file_id += 1
            files.append((file_id, corpus, f"/c/{corpus}/{file_id}.txt"))
            for _ in range(6):
                line_id += 1
                words = [rnd.choice(own) if rnd.random() < 0.6 else rnd.choice(shared) for _ in range(12)]
                lines.append((line_id, file_id, " ".join(words)))
    # An unassigned file written like a manual, and a file missing from the catalogue.
    files.append((100, None, "/c/unknown/100.txt"))
    lines += [(1000 + i, 100, "press the button and install the screw") for i in range(3)]
    lines.append((2000, 200, "lol anyone posted a reply in this thread"))
    fdf = spark.createDataFrame(files, "file_id bigint, corpus string, path string")
    ldf = spark.createDataFrame(lines, "line_id bigint, file_id bigint, text string")
    out = {r["file_id"]: r for r in classify_files(ldf, fdf).collect()}
    labelled = [r for r in out.values() if r["corpus"] is not None]
    assert len(labelled) == 24
    accuracy = sum(r["correct"] for r in labelled) / len(labelled)
    assert accuracy >= 0.95
    assert out[100]["predicted"] == "manuals" and out[100]["correct"] is None
    assert out[200]["predicted"] == "forum"
