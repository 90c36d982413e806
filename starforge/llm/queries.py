"""Jobs that run the corpus operators on a data directory and return one summary row per item."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import deduplicate_by_key
from starforge.llm.embedding_dedup import find_near_duplicate_vectors
from starforge.llm.jaccard_join import find_near_duplicate_groups
from starforge.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from starforge.llm.packing import tokenize_and_chunk, pack_pieces
from starforge.llm.piece_codec import encode_pieces
from starforge.llm.quality_rules import add_quality_metrics, remove_frequent_lines
from starforge.llm.substring_dedup import remove_repeated_passages
from starforge.llm.suffix_dedup import remove_repeated_bytes
from starforge.llm.token_counts import count_tokens
from starforge.llm.toxicity import (
    ToxicityModel,
    infer_toxic_spans,
    score_toxicity,
    train_span_tagger,
)
from starforge.operators.skew import repartition_for_parallelism
from starforge.plans.inputs import table_path
from starforge.workspace import short_lived_steps

CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 4096
END_ID = 1


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(
        read(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(docs, build_language_model(docs))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return per-document removal statistics."""
    result = remove_repeated_passages(read(spark, data_dir, "documents"), min_words=20)
    normalized = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality and boilerplate filters."""
    docs = deduplicate_by_key(
        read(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    removal_stats = remove_frequent_lines(docs).drop("text", "source", "kept_text")
    metrics = add_quality_metrics(docs).drop("text", "source")
    passes_filters = ~F.col("base_failed") & ~F.col("depleted")
    return metrics.join(removal_stats, "doc_id").select(
        *metrics.columns,
        passes_filters.alias("kept"),
        "n_lines_removed",
        "n_words_removed"
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents over the context length."""
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(
        read(spark, data_dir, "documents"), path, check_every_text=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(
        docs, build_toxicity_model(docs, read(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        held_out(),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        F.size("spans").alias("n_spans"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    return build_packing_layout(read(spark, data_dir, "documents"), tokenizer_dir)


JOBS = (
    repeated_bytes,
    document_languages,
    repeated_passages,
    quality_verdicts,
    similar_vectors,
    document_token_counts,
    piece_round_trips,
    similar_documents,
    toxicity_scores,
    packed_documents,
)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token ids with a checksum."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(docs, path, END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents outside the holdout set."""
    with short_lived_steps(docs.sparkSession):
        return train_language_model(docs.filter(~held_out()))


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxic span tagger on the labels outside the holdout set."""
    with short_lived_steps(docs.sparkSession):
        return train_span_tagger(infer_toxic_spans(docs, labels.filter(~held_out())))


def held_out() -> Column:
    """Return a boolean column marking the 20% of documents held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and repartition it for parallelism."""
    return repartition_for_parallelism(
        spark.read.parquet(table_path(data_dir, table_name))
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
