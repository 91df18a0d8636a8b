"""Corpus statistics on small made-up catalogues and lines."""

from wordsift.operators.profiles import corpus_profile, stop_list_dead_entries
from wordsift.sources.corpus import corpus_file_map, corpus_lines


def test_profile_counts_lines_blanks_and_hidden_only_corpora(spark):
    # Made-up catalogue: corpus "b" has only a hidden file, "c" has a file without lines.
    files = spark.createDataFrame(
        [(1, "a", "/x/a/1.txt"), (2, "b", "/x/b/_tmp"), (3, "c", "/x/c/3.txt"), (4, None, "/x/4.txt")],
        "file_id bigint, corpus string, path string",
    )
    lines = spark.createDataFrame(
        [(1, 1, "apple pear apple"), (2, 1, "   "), (3, 1, None), (3, 1, None), (4, 2, "hidden words"), (5, 4, "none")],
        "line_id bigint, file_id bigint, text string",
    )
    names = files.where("corpus is not null").select("corpus").distinct()
    sel = corpus_lines(lines, files, None, ["text"])
    got = {r["corpus"]: tuple(r)[1:] for r in corpus_profile(sel, corpus_file_map(files), names).collect()}
    # n_files, n_lines, n_blank, n_tokens, n_words, n_long
    assert got == {"a": (1, 3, 2, 3, 2, 2), "b": (0, 0, 0, 0, 0, 0), "c": (1, 0, 0, 0, 0, 0)}


def test_dead_stop_list_entries(spark):
    tokens = spark.createDataFrame([("the",), ("The",), ("apple",)], "word string")
    stop = spark.createDataFrame([("the",), ("of",), ("of",), ("apple",)], "word string")
    assert sorted(r["word"] for r in stop_list_dead_entries(tokens, stop).collect()) == ["of"]
