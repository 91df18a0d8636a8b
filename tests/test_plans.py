"""The physical plans the jobs are meant to have: pruned scans, map-side work, no Python per row."""

import contextlib
import io
import re

from wordsift.plans import queries as Q


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_common_words_plan(spark, tables_dir):
    plan = plan_text(Q.top_k_words(spark, f"{tables_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert re.search(r"BroadcastHashJoin .*LeftAnti", plan)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scans = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<line_id:bigint,file_id:bigint,text:string>" in scans
    assert any("corpus" in s and "path" in s for s in scans)
    assert "In(corpus, [forum,newswire])" in plan
    # One shuffle removes re-delivered lines, one combines the partial counts per word.
    exchanges = re.findall(r"hashpartitioning\((\w+)", plan)
    assert sorted(set(exchanges)) == ["line_id", "word"]
    assert "partial_count" in plan


def test_word_count_plan_combines_map_side(spark, tables_dir):
    plan = plan_text(Q.word_count(spark, f"{tables_dir}/sf0.001"))
    assert "partial_count" in plan
    assert "struct<line_id:bigint,text:string>" in plan
    assert "EvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, tables_dir):
    plan = plan_text(Q.top_k_words_per_corpus(spark, f"{tables_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_distinct_counts_shuffle_no_lines(spark, tables_dir):
    for query in (Q.document_frequency, Q.vocabulary_growth, Q.suggest_stopwords, Q.approx_distinct_words):
        assert "hashpartitioning(line_id" not in plan_text(query(spark, f"{tables_dir}/sf0.001"))
