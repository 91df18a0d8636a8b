"""Ready-made jobs over a folder of tables: one per operation on training data.

Each takes (spark, folder) and returns its whole result.  Tokenizer files are
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.llm import chat, exact_dedup, metric_search, mixing, ngram_join, pieces, pii, template_lines, token_counts, toxicity
from wordsift.llm.license_rules import license_rules, phrase_rules
from wordsift.llm.license_scan import count_words, scan_licenses
from wordsift.llm.ranked_search import ranked_search
from wordsift.llm.samples import labelled_sample
from wordsift.sources.tables import Tables

#: Wanted shares of tokens by language and quality.
MIX = {"en good": 0.5, "de good": 0.17, "fr good": 0.17, "es good": 0.11, "en poor": 0.02, "de poor": 0.01, "fr poor": 0.01, "es poor": 0.01}

#: Phrases that are reported wherever they stand, even within the name of another license.
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

PIECE_MODEL, RANK_FILE = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A local tokenizer file, as a path that Spark reads on the driver's side."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_documents(docs: DataFrame, labels: DataFrame, floor: float = 0.0, budget: float = 1.0) -> DataFrame:
    """Rates per document for the wanted shares of languages, of good and poor quality as labelled."""
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality")
    domain = F.concat_ws(" ", "lang", F.when(F.col("quality") == 1, "good").otherwise("poor"))
    labelled = labelled_sample(docs.where("lang is not null").select("doc_id", "text", "lang"), usable)
    return mixing.mix(docs, labelled.select("text", domain.alias("domain")), MIX, floor, budget)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to read each document so that languages and quality meet their target shares of tokens."""
    tables = Tables(spark, folder)
    return mix_documents(tables.read("documents"), tables.read("labels"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    vocabulary = pieces.read_vocabulary(spark, tokenizer_file(PIECE_MODEL))
    encoded = pieces.encode(Tables(spark, folder).read("documents").select("doc_id", "text"), vocabulary)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(encoded, vocabulary).select("doc_id", F.size("pieces").alias("n_pieces"), same.alias("round_trip"), "pieces")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what can be read back from the output."""
    done = chat.format_conversations(turns).withColumn("turns", chat.parse(F.col("formatted")))
    done = done.withColumn("loss", chat.loss_text(F.col("segments")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on labelled documents, without the fifth that is held out for measuring."""
    usable = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 5 != 0").select("doc_id", "toxic")
    # copies would make any of their words look telling
    return toxicity.fit(labelled_sample(docs.select("doc_id", "text"), usable).select("text", "toxic").distinct())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    tables = Tables(spark, folder)
    docs = tables.read("documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, tables.read("labels")))
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    found = exact_dedup.deduplicate(Tables(spark, folder).read("documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding, on a scale of 1/256."""
    rows = Tables(spark, folder).read("embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint"))
    vectors = rows.where(finite).select("vec_id", vector.alias("vector"))
    return metric_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after masking personal data, encoding only what the masks touch."""
    ranks = token_counts.read_ranks(spark, tokenizer_file(RANK_FILE))
    found = pii.detect_masks(Tables(spark, folder).read("documents").select("doc_id", "text"))
    before = token_counts.count(found, ranks)
    after = token_counts.recount(before.withColumn("n_before", F.col("n_tokens")), ranks)
    return after.select("doc_id", F.col("n_before").alias("n_tokens"), F.col("n_tokens").alias("n_tokens_masked"), "n_encoded")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and the spans."""
    found = pii.detect(Tables(spark, folder).read("documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *map(of, pii.KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near copies and how many documents it is similar to."""
    return ngram_join.similarity_join(Tables(spark, folder).read("documents"))


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return template_lines.drop_shared_lines(Tables(spark, folder).read("documents").select("doc_id", "text"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes, and how likely one applies to it."""
    docs = Tables(spark, folder).read("documents").select("doc_id", "text")
    found = scan_licenses(docs, [*license_rules(), *phrase_rules(LICENSE_PHRASES)])
    found = found.withColumn("phrases", F.filter("licenses", lambda p: p["always"]))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform("phrases", lambda p: p["start"].cast("bigint"))
    return found.select(
        "doc_id",
        count_words(F.col("text")).alias("n_words"),
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("licenses").alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda p: p["weight"])), F.lit(0.0)).alias("score"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    tables = Tables(spark, folder)
    return ranked_search(tables.read("documents"), tables.read("benchmark"), k=10)
