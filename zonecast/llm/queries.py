"""Named queries over a folder of Parquet tables, each with settings for production use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import (contamination, extraction, filter_audit, language, licenses, mixing, neighbours, packing, prefixes,
                          simhash, topk, warc)
from zonecast.session import work_root

SEQUENCE_TOKENS = 1024
MIX_EPOCHS = 2
# Shares of the mix by length of text and then by language; what isn't listed has weight 1.
MIX_WEIGHTS = {
    ("short",): 1, ("medium",): 3, ("long",): 2,
    ("short", "en"): 3, ("medium", "en"): 3, ("long", "en"): 3,
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_form(text: Column) -> Column:
    """The domain a document is mixed under: how long its text is."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1000, "short").when(n < 10_000, "medium").otherwise("long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back and describe their payloads."""
    root = work_root(spark, "warc")
    index = warc.write_archives(_table(spark, data_dir, "pages"), root)
    stored = warc.read_records(index, root).select(
        "id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("digest")).checkpoint()
    # A revisit has the payload of the response with its digest, whatever their ids are.
    whole = stored.where("record_type = 'response'").groupBy("digest").agg(F.max("bytes").alias("whole_bytes"))
    again = stored.where("record_type = 'revisit'").join(whole, "digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.where("record_type = 'response'").select("id", "bytes", "digest", "record_type", "refers_to").union(
        again.select("id", "whole_bytes", "digest", "record_type", "refers_to")).toDF(*columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return _table(spark, data_dir, "pages").select(
        "page_id", "url", extraction.extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return neighbours.near_duplicates(_table(spark, data_dir, "embeddings"), min_cosine=0.9)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by the product of 8-bit components."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(F.lit(256.0) * x).cast("double"))
    finite = F.when(topk.usable(F.col("embedding")), whole)
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", finite.alias("embedding"))
    found = topk.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, max_bits=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.predictor(spark, model)(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.cross_entropy",
        "found.accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix with set shares of text lengths and languages, as often as they are taken."""
    docs = _table(spark, data_dir, "documents").withColumn("form", text_form(F.col("text")))
    return mixing.mix(docs, ["form", "lang", "source"], MIX_WEIGHTS, max_epochs=MIX_EPOCHS).select(
        "doc_id", "form", "lang", "source", "n_chars")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of fixed length."""
    return packing.pack(_table(spark, data_dir, "documents"), capacity=SEQUENCE_TOKENS)


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared or single beginning of the conversations, with a digest of those that end there."""
    nodes, ends = prefixes.prefix_tree(turns, conversations)
    digest = F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    return nodes.join(prefixes.end_digests(ends), ["conv_id", "depth"], "left").select(*nodes.columns, digest)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could be applied in."""
    return filter_audit.audit_orders(filter_audit.failure_counts(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they are from."""
    found = contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")
