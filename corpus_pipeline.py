"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, data folder) and returns a table. All but the
last return the columns of documents, for what the stage keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siting.llm import line_dedup, mixing, ngram_join, packing, quality
from siting.llm.bpe import BpeFile
from siting.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled documents of the folder, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~quality.held_out())
    model = quality.train(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return quality.with_quality(docs, model, score_col="_score").where("_score >= 0.7").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line holds already."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.drop_near_copies(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    text = F.col("text")
    weights = mixing.cyclic_weights(docs, [3, 1, 2])
    mixed = mixing.mix_sources(docs, weights, mixing.word_count(text), mixing.letter_share(text))
    return mixing.take_copies(docs, mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, BpeFile(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; what lies between them is staged in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
