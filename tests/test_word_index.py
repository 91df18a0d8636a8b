"""The word index: its rows, and how little of it one look-up reads."""

from wordsift.operators import word_index

TOKENS = "word string, file_id bigint, line_no bigint"


def scanned_rows(df):
    """Rows that the file scan of an executed query gave out."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_rows_of_the_index(spark):
    data = [("fig", 1, 7), ("fig", 1, 3), ("fig", 2, 9), ("Fig", 1, 3)]
    index = word_index.index_words(spark.createDataFrame(data, TOKENS))
    assert sorted(map(tuple, index.collect())) == [("Fig", 1, 1, 3), ("fig", 1, 2, 3), ("fig", 2, 1, 9)]


def test_a_look_up_reads_a_fraction(spark, scratch):
    words = spark.range(60_000).selectExpr("concat('w', id % 6000) as word", "id % 10 as file_id", "id as line_no")
    hot = spark.range(30_000).selectExpr("'the' as word", "id as file_id", "id as line_no")  # a third of all rows
    path = f"{scratch}/index"
    word_index.write_word_index(word_index.index_words(words.unionByName(hot)), path, 32_000)
    total = word_index.read_word_index(spark, path).count()
    assert total == 36_000
    found = word_index.look_up(spark, path, ["w77"])
    assert {tuple(r) for r in found.collect()} == {("w77", 7, 10, 77)}
    assert scanned_rows(found) < total / 10
    assert word_index.look_up(spark, path, ["the", "w5999"]).count() == 30_001
    assert word_index.look_up(spark, path, ["unheard"]).count() == 0
