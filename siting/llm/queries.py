"""The corpus operators applied to the tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siting.llm import collocations, exact_dedup, fingerprints, line_dedup, mixing, ngram_join, packing, paragraphs, quality, secrets, sharding, token_file
from siting.llm.bpe import BpeFile


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, the digest of the fixed-pattern spans, all spans."""
    return secrets.summarise_findings(secrets.scan_secrets(_documents(spark, data_dir), BpeFile()))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the row of its group of equal texts that stays."""
    return exact_dedup.mark_exact_copies(_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def even_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Documents in 40 shards of near equal bytes, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    return sharding.assign_shards(rows, shards, F.col("group"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, sources weighing 3, 1, 2 in turn."""
    docs = _documents(spark, data_dir)
    weights = mixing.cyclic_weights(docs, [3, 1, 2])
    text = F.col("text")
    mixed = mixing.mix_sources(docs, weights, mixing.word_count(text), mixing.letter_share(text))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edit of it, which ends in the beginning of the next document."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
         ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
    )

    def compare(rows: Iterator[tuple[int, str, str]]) -> Iterator[dict]:
        known, known_chunks = None, {}
        for doc_id, text, following in rows:
            own = known_chunks if text == known else fingerprints.chunk_set(text)
            known, known_chunks = following, fingerprints.chunk_set(following)
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            changed = fingerprints.chunk_set(edited)
            yield {
                "doc_id": doc_id,
                "n_chars": len(text),
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": fingerprints.fingerprint(own),
                "edited_fingerprint": fingerprints.fingerprint(changed),
                "near_edited": fingerprints.likeness(own, changed),
                "near_next": fingerprints.likeness(own, known_chunks),
            }

    return fingerprints.map_with_next(_documents(spark, data_dir), compare, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row for each piece."""
    return packing.pack_documents(_documents(spark, data_dir), BpeFile()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, by a network trained outside the held-out quarter."""
    docs = _documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~quality.held_out())
    scored = quality.with_quality(docs.select("doc_id", "text"), quality.train(docs, labels))
    return scored.select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return ngram_join.ngram_components(_documents(spark, data_dir), width=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat an earlier one, in whatever document it stands."""
    return paragraphs.repeated_passages(_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document with a word, the numbers of the lines that repeat an earlier line, here or elsewhere."""
    return line_dedup.repeated_lines(_documents(spark, data_dir)).select("doc_id", "n_lines", "repeated")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the token files just written."""
    return token_file.read_token_files(token_file.write_token_files(_documents(spark, data_dir), token_file.WordTokenizer()))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most and apart least."""
    return collocations.mine_collocations(_documents(spark, data_dir))
