"""Exact deduplication with a streaming job that remembers every text it has seen.

A stream of text digests updates keyed state on disk (RocksDB), which never
expires: per key the document that was delivered first, the file that holds its
content, and how many documents had it.  Documents that hit a known key are then
compared byte for byte with that document, whose text is read again from where
the state locates it.  A text that differs moves on to the next key of its digest.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordsift.session import broadcast_if_small, cut_lineage, fresh_dir

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # else each state partition reserves 4 MB of disk, however small its state
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_ARRIVALS = "doc_id bigint, digest string, file string, delivery int, mark bigint, row bigint, change int"
_KEEP = "struct<delivery: int, doc_id: bigint, mark: bigint, row: bigint, file: string>"


def normalized(text: str = "text") -> Column:
    """Each run of white space as one space; null as empty."""
    return F.coalesce(F.regexp_replace(text, r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " "), F.lit(""))


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def absorb(spark: SparkSession, arrivals: str, work: str) -> DataFrame:
    """Update the state kept in ``work`` with new files of (doc_id, digest, file) under ``arrivals``.

    Rows may also hold ``delivery``, which decides before the doc_id who came first,
    ``mark`` and ``row``, which decide after it, and ``change``, -1 to take back a row
    counted before.  Returns the state as a table (digest, keep_id, keep_file,
    keep_delivery, keep_mark, keep_row, seen).  Files already absorbed by an earlier call are not read again;
    a stopped run goes on where it was, and a repeated micro-batch replaces its own output.
    """
    before = {k: spark.conf.get(k, None) for k in _STATE_SETTINGS}
    for k, v in _STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        stream = spark.readStream.schema(_ARRIVALS).parquet(arrivals)
        change = F.coalesce("change", F.lit(1))
        arrived = F.when(change > 0, F.struct("delivery", "doc_id", "mark", "row", "file"))
        state = stream.groupBy("digest").agg(F.min(arrived).alias("keep"), F.sum(change).alias("seen"))
        query = (
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{work}/progress")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{work}/updates/batch={i}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    updates = spark.read.schema(f"digest string, keep {_KEEP}, seen bigint, batch int").parquet(f"{work}/updates")
    latest = updates.groupBy("digest").agg(F.max(F.struct("batch", "seen", "keep")).alias("last"))
    keep = F.col("last.keep")
    return latest.select(
        "digest",
        keep["doc_id"].alias("keep_id"),
        keep["file"].alias("keep_file"),
        keep["delivery"].alias("keep_delivery"),
        keep["mark"].alias("keep_mark"),
        keep["row"].alias("keep_row"),
        F.col("last.seen").alias("seen"),
    )


def deduplicate(docs: DataFrame, digest=text_digest, work: str | None = None, delivery: int = 0) -> DataFrame:
    """One row per document: which document it repeats and whether it stays.

    Texts are equal when identical after turning each run of white space into one
    space; null counts as empty.  Of equal texts the smallest ``doc_id`` stays; a
    null doc_id counts as the smallest, and of equal rows one stays.  Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``keep_file``,
    and ``mark`` and ``keep_mark``, hashes of both documents' unchanged texts.
    ``digest`` maps a normalised text to its key; texts that share one without being
    equal are told apart by their content.

    With a shared folder ``work``, later calls go on from the texts seen by earlier
    ones.  They number their ``delivery`` upwards from 0, each number once, and read
    ``docs`` from Parquet files that stay in place.  A document that stayed in one
    delivery stays for good; group sizes count all documents so far.
    """
    spark = docs.sparkSession
    work = work or fresh_dir(spark, "exact-dedup")
    texts = docs.select("doc_id", normalized().alias("normal"), F.xxhash64("text").alias("mark"))
    texts = texts.withColumn("digest", digest(F.col("normal")))
    arrived = texts.select("doc_id", "digest", F.input_file_name().alias("file"), F.lit(delivery).alias("delivery"), "mark")
    place = f"{work}/arrivals/{delivery}"
    arrived.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{place}-0")
    rows = spark.read.schema(_ARRIVALS).parquet(f"{place}-0").withColumn("key", F.col("digest"))

    turn = 0
    while True:
        known = cut_lineage(absorb(spark, f"{work}/arrivals/*", work)).withColumnRenamed("digest", "key")
        unequal = _unequal(texts.withColumn("key", _key(turn)), known, delivery, f"{work}/repeated/{delivery}-{turn}")
        if unequal.isEmpty():
            break
        # take the differing texts back from this key and send them to the next one of their digest
        moved = cut_lineage(rows.where(F.col("key") == _key(turn)).join(unequal, ["digest", "mark"], "left_semi"))
        turn += 1
        back = moved.withColumn("digest", F.col("key")).withColumn("change", F.lit(-1))
        on = moved.withColumn("digest", _key(turn)).withColumn("change", F.lit(1))
        back.unionByName(on).drop("key").write.parquet(f"{place}-{turn}")
        rows = rows.join(moved.select("row"), "row", "left_anti").unionByName(moved.withColumn("key", _key(turn)))
        texts = texts.join(unequal, ["digest", "mark"], "left_semi")

    first = F.expr("row = keep_row and delivery = keep_delivery")
    found = rows.join(known, "key")
    return found.select("doc_id", "digest", "keep_id", "keep_file", F.col("seen").alias("group_size"), first.alias("kept"), "mark", "keep_mark")


def _key(turn: int) -> Column:
    """The key of texts that differ from ``turn`` others with their digest."""
    return F.concat("digest", F.lit(f"#{turn}")) if turn else F.col("digest")


def _unequal(texts: DataFrame, known: DataFrame, delivery: int, path: str) -> DataFrame:
    """(digest, mark) of the ``texts`` that differ from the document kept under their key."""
    # only texts seen more than once are written out and compared
    repeated = broadcast_if_small(known.where("seen > 1").select("key", "keep_id", "keep_mark", "keep_delivery"))
    texts.join(repeated, "key").write.parquet(path)
    schema = "key string, doc_id bigint, normal string, mark bigint, digest string, keep_id bigint, keep_mark bigint, keep_delivery int"
    repeats = texts.sparkSession.read.schema(schema).parquet(path)
    original = F.expr(f"keep_delivery = {delivery} and doc_id <=> keep_id and mark = keep_mark")
    originals = repeats.where(original).select("key", F.col("normal").alias("original"))
    if delivery:
        earlier = repeats.where(F.col("keep_delivery") != delivery).select("key").distinct()
        originals = originals.unionByName(_located(known.join(earlier, "key")))
    # written before the join, so that the copies of a very frequent text can be split over tasks
    originals = cut_lineage(originals.groupBy("key").agg(F.first("original").alias("original")))
    differs = repeats.where(~original).join(originals, "key").where("normal != original")
    return cut_lineage(differs.select("digest", "mark").distinct())


def _located(known: DataFrame) -> DataFrame:
    """(key, original): the texts of documents kept by earlier deliveries, read from the files that hold them."""
    spark = known.sparkSession
    places = cut_lineage(known.select("key", "keep_id", "keep_mark", "keep_file"))
    files = [r.keep_file for r in places.select("keep_file").distinct().collect()]  # names of files, not of documents
    if "" in files:
        raise ValueError("an earlier delivery was not read from files, so its texts cannot be compared")
    if not files:
        return spark.createDataFrame([], "key string, original string")
    kept = spark.read.schema("doc_id bigint, text string").parquet(*map(unquote, files))
    kept = kept.select("doc_id", normalized().alias("original"), F.xxhash64("text").alias("mark"), F.input_file_name().alias("file"))
    same = F.expr("doc_id <=> keep_id and mark = keep_mark and file = keep_file")
    return kept.join(broadcast_if_small(places), same).select("key", "original")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, columns unchanged.

    ``deduplicate`` says which row stays.  Rows that share a doc_id are judged each
    for its own text.
    """
    found = deduplicate(docs).where("not kept")
    equal = F.expr("doc_id <=> keep_id and mark = keep_mark").alias("_equal")
    dropped = cut_lineage(found.select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"), equal))
    row = F.expr("doc_id <=> _id and xxhash64(text) = _mark")
    single = docs.join(dropped, row, "left_anti")
    repeated = dropped.where("_equal")
    if repeated.isEmpty():
        return single
    # equal rows cannot be told apart, so all of them went; one of each comes back
    return single.unionByName(docs.join(repeated, row, "left_semi").dropDuplicates(["doc_id", "text"]))
