"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last pass through every column of ``docs``,
regardless of its name, so stages can be skipped or reordered. Every stage returns an empty result
for empty input.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import queries
from starforge.llm.corpus import deduplicate_by_key, run_final_step
from starforge.llm.jaccard_join import find_near_duplicate_groups
from starforge.llm.language_id import predict_language
from starforge.llm.substring_dedup import remove_repeated_passages
from starforge.llm.toxicity import predict_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on ``labels`` in ``sf_dir``. Null texts are kept."""
    model = queries.build_toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.filter(~predict_toxicity(model)["toxic"])


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, contains no letters or has an ambiguous language.

    If there are no language labels to train on, every text that contains a letter is kept.
    """
    model = queries.build_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(~predict_language(model)["ambiguous"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (Jaccard threshold 0.8, five-word shingles).

    Texts without words are kept. Rows with a null id are dropped, and ids are deduplicated.
    """

    def find_duplicate_ids() -> DataFrame:
        groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
        return groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")

    duplicates = run_final_step(spark, find_duplicate_ids)
    return deduplicate_by_key(docs).join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans after their first occurrence, and drop texts that lose every word.

    ``n_chars`` is updated to match. Rows with a null id are dropped, and ids are deduplicated.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row")), 20
    )
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    is_unchanged = F.col("n_removed") == 0
    remaining_docs = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    row = F.when(is_unchanged, F.col("row")).otherwise(updated_row)
    return remaining_docs.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 4,096 tokens. A null text counts as one token."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing the result of each stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_final_step(spark, functools.partial(stage, spark, docs, sf_dir))
    return docs
