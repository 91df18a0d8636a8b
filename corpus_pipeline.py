"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder), where ``docs`` are the documents that
the stage before has kept and ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm import exact_dedup, ngram_join, pieces, toxicity
from wordsift.llm.queries import PIECE_MODEL, mix_documents, tokenizer_file, toxicity_model
from wordsift.session import fresh_dir
from wordsift.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, does not reject."""
    model = toxicity_model(docs, Tables(spark, folder).read("labels"))
    return toxicity.score(docs, model).where("predicted = 0").drop("score", "predicted")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text; of equal rows one stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group connected by similar texts."""
    dropped = ngram_join.similarity_join(docs).where("doc_id != class_id")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of scarce domains repeated until tokens come near the target shares.

    Documents without a doc_id stay once; those that share one are repeated equally often.
    """
    mixed = mix_documents(docs, Tables(spark, folder).read("labels"), floor=1.0, budget=1.3)
    copies = mixed.where("doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.greatest("_copies", F.lit(1))))
    return docs.join(copies, "doc_id", "left").withColumn("_copy", times).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids per document."""
    vocabulary = pieces.read_vocabulary(spark, tokenizer_file(PIECE_MODEL))
    return pieces.encode(docs.select("doc_id", "source", "lang", "text"), vocabulary).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_domains),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's output is written and read again."""
    docs = Tables(spark, folder).read("documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
