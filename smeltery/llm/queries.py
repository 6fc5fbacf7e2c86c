"""Queries that run each operator with production parameters on a full source table.

The source directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha1, sha2, size

from smeltery.llm import toxicity
from smeltery.llm.documents import read_table, valid_text
from smeltery.llm.licenses import scan_licenses, train_license_model
from smeltery.llm.line_dedup import remove_duplicate_lines
from smeltery.llm.near_dedup import find_near_duplicate_classes
from smeltery.llm.neighbours import build_index, find_nearest_neighbours
from smeltery.llm.packing import chunk_documents, pack_pieces
from smeltery.llm.sentence_pieces import encode_and_decode
from smeltery.llm.suffix_dedup import remove_duplicate_passages
from smeltery.llm.vocabularies import resolve_vocabulary_path
from smeltery.llm.warc import find_captures, read_captures, write_archive
from smeltery.runtime.scratch import create_shared_folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def neighbour_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with id divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def archive_round_trip(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, look up every URL in the index, and summarise the records read back."""
    archive_dir = archive_dir or str(create_shared_folder(spark, "archive"))
    pages = read_table(spark, source_dir, "pages")
    write_archive(pages, archive_dir)
    return read_captures(find_captures(pages, archive_dir), archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def piece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    docs = _read_texts(spark, source_dir).withColumn(
        "text_sha256", sha2(valid_text(), 256)
    )
    return encode_and_decode(docs, model_path).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
        "sha2(text, 256) = text_sha256 AS round_trip",
    )


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of the remaining text."""
    return remove_duplicate_lines(_read_texts(spark, source_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicate_classes(_read_texts(spark, source_dir))


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the source labels, excluding the held-out third."""
    labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity_model(_read_texts(spark, source_dir), labels)


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, source_dir), toxicity_model(spark, source_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licences detected in each document and the paragraphs that declare them."""
    docs = _read_texts(spark, source_dir)
    return scan_licenses(docs, train_license_model(docs))


def passage_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier document, and hash the remainder."""
    removed_bytes = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_passages(_read_texts(spark, source_dir)).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a 1024-token sequence and a checksum of its ids."""
    docs = _read_texts(spark, source_dir)
    chunks = chunk_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    summaries = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(summaries, docs.count())


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
