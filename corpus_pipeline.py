"""From raw documents to packed training sequences, in stages that are stored one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import language, mixing, packing, simhash
from zonecast.llm.queries import MIX_EPOCHS, MIX_WEIGHTS, SEQUENCE_TOKENS, text_form
from zonecast.session import work_root


def _own_columns(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit no known language, and set ``lang`` to the language found for the others."""
    found = language.predictor(spark, language.train(docs))(F.col("text"))
    return docs.withColumn("__found", found).where("__found.accepted").withColumn(
        "lang", F.col("__found.lang")).select(*_own_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents up to the target shares; a document taken twice gives two rows."""
    formed = docs.withColumn("__form", text_form(F.col("text")))
    return mixing.mix(formed, ["__form", "lang", "source"], MIX_WEIGHTS, max_epochs=MIX_EPOCHS).select(
        *_own_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every text in sequences of fixed length; see ``packing.pack`` for the columns."""
    return packing.pack(docs, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``, each stored before the next begins."""
    root = work_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
