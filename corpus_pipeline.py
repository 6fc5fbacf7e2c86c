"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, boilerplate lines, near-duplicates and duplicate passages, in that order,
then tokenises and packs the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is
the source table directory, and all but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from smeltery.llm import documents
from smeltery.llm.line_dedup import remove_duplicate_lines
from smeltery.llm.near_dedup import remove_near_duplicates
from smeltery.llm.packing import chunk_documents, pack_pieces
from smeltery.llm.queries import PACKING_TOKENIZER, toxicity_model
from smeltery.llm.suffix_dedup import remove_duplicate_passages
from smeltery.llm.toxicity import remove_toxic_documents
from smeltery.llm.vocabularies import resolve_vocabulary_path
from smeltery.runtime.scratch import scratch_space


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon fit on ``sf_dir`` labels. Keeps null and empty texts."""
    return remove_toxic_documents(docs, toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines. A document is dropped only if the removal empties it."""
    deduped_df = remove_duplicate_lines(_nest_columns(docs))
    return _with_updated_text(deduped_df.filter("n_dropped = 0 OR text <> ''"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest id. Empty texts form one cluster."""
    return remove_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents. A document is dropped only if this empties it."""
    deduped_df = remove_duplicate_passages(_nest_columns(docs), whole_characters=True)
    retained_df = deduped_df.filter("size(spans) = 0 OR length(kept) > 0")
    return _with_updated_text(
        retained_df.withColumn("text", col("kept").cast("string")), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a 1024-token sequence."""
    chunks_df = chunk_documents(docs, resolve_vocabulary_path(PACKING_TOKENIZER))
    return pack_pieces(chunks_df, docs.count()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to shared storage."""
    docs = documents.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_space(spark) as materialise_result:
        for _, stage in cleaning_stages:
            with scratch_space(spark) as materialise_intermediate:
                docs = materialise_intermediate(stage(spark, docs, sf_dir))
        return materialise_result(last_stage(spark, docs, sf_dir))


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", documents.carried(docs))


def _with_updated_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the updated text (never null) and its length."""
    updated_columns = [name for name in ("text", "n_chars") if name in docs.columns]
    with_length_df = df.withColumn("n_chars", length("text").cast("long"))
    return documents.restore_columns(with_length_df, docs, *updated_columns)
