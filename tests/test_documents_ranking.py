"""The common-words ranking over the documents table, split into even and odd documents."""

import pytest
from pyspark.sql import functions as F

from wordsift.plans.jobs import rank_common_words

# Frequent long words of the documents' prose used as the stop list, with a
# lower-case form whose capitalised form must survive.
STOP = ["the", "of", "and", "thatin", "ononst", "thing", "nicht", "eriner"]

EXPECTED = {
    "sf0.001": [
        (25, "thtion"), (22, "thble"), (20, "attion"), (19, "ering"), (18, "erble"),
        (18, "that."), (15, "Eriner"), (15, "anea."), (15, "oning"), (15, "thanea."),
    ],
    "sf0.01": [
        (216, "the&&&"), (143, "thble"), (113, "of%%%"), (105, "thtion"), (100, "attion"),
        (96, "and&&&"), (84, "erble"), (82, "anea."), (82, "ertion"), (81, "thanea."),
    ],
}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_even_against_odd_documents(spark, tables_dir, folder):
    docs = spark.read.parquet(f"{tables_dir}/{folder}/documents.parquet")
    tagged = docs.select((F.col("doc_id") % 2 + 1).cast("int").alias("src"), "text")
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    got = [(r["cnt"], r["word"]) for r in rank_common_words(tagged, stop, 10).collect()]
    assert got == EXPECTED[folder]
