"""DataFrame utilities shared by the corpus operators."""

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.components import label_components
from starforge.operators.dedupe import top_n_per_key
from starforge.operators.joins import lookup
from starforge.workspace import materialize, scratch_path, short_lived_steps

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Target sample size per salt bucket. Salting avoids ranking a whole label in a single task.
_LOT_ROWS = 25


def text_bytes() -> Column:
    """Return ``text`` cast to binary, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def valid_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash, to compare content without shuffling it."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up the shuffle files used to compute it."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def run_final_step(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` like `step`, and clean up its intermediate steps."""
    path = scratch_path(spark, "step")
    with short_lived_steps(spark), _enable_shuffle_cleanup(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = "_spare"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null ``key``.

    Keys are counted first to avoid shuffling the full table when it has no duplicates.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    rank_col = get_unused_column_name(df)
    order_by = [F.desc(order_col), F.to_json(F.struct("*"))]
    return top_n_per_key(non_null_df, [key], order_by, 1, rank_col).drop(rank_col)


def find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return duplicate rows, with the smallest ``doc_id`` of their ``digest`` as ``original``."""
    counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*")
    )
    originals = step(counts.filter(F.col("count(1)") > 1).select("digest", "original"))
    return step(
        lookup(digests, originals, ["digest"]).filter(
            F.col("original") < F.col("doc_id")
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component_id``, the smallest reachable id."""
    nodes = edges.select(F.explode(F.array(*edges.columns)).alias("node")).distinct()
    components = step(label_components(nodes, "node", edges))
    min_ids = step(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return step(lookup(components, min_ids, ["component"]).drop("component"))


def sample_per_label(
    docs: DataFrame, labels: DataFrame, per_label: int, most_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``per_label`` documents per label.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are ignored.
    Sampling uses a hash of the id, so it is independent of partitioning. Every label is sampled.
    If the total would exceed ``most_docs``, that budget is split evenly across the labels, with at
    least one document each.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = step(labels.groupBy("label").count())
    n_labels = max(label_counts.count(), 1)
    per_label = max(min(per_label, most_docs // n_labels), 1)
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    is_candidate = hash_fraction * F.col("count") < 2 * max(per_label, _LOT_ROWS)
    candidates = lookup(labels, label_counts, ["label"]).filter(is_candidate)
    n_buckets = max(per_label // _LOT_ROWS, 1)
    salted = candidates.withColumn("lot", F.pmod(F.hash("doc_id"), F.lit(n_buckets)))
    order_by = [hash_fraction, F.col("doc_id")]
    sampled = top_n_per_key(
        salted, ["label", "lot"], order_by, per_label // n_buckets, "rank"
    )
    if n_labels <= most_docs:
        sampled = F.broadcast(sampled)
    texts = docs.select("doc_id", "text").join(sampled, "doc_id")
    texts = texts.select("doc_id", "label", valid_text().alias("text"))
    return step(
        top_n_per_key(texts, ["doc_id", "label"], [F.desc("text")], 1, "rank").drop(
            "rank"
        )
    )


@contextlib.contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
