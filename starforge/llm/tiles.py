"""Partition a group that is too large for one task into tiles, each a pair of blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame, block: Column, n_active_blocks: Column, n_blocks: Column
) -> DataFrame:
    """Add ``block`` and replicate each row to every tile of its block, keyed by `TILE_COLUMNS`.

    Blocks are numbered from 0. Each of the first ``n_active_blocks`` is paired with every block,
    including itself, in exactly one tile. The remaining blocks need no comparison among themselves
    and are not paired with each other.
    """
    df = df.withColumn("block", block)
    n_partners = F.when(F.col("block") < n_active_blocks, n_blocks).otherwise(
        n_active_blocks
    )
    replicated = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_key = (F.least("block", "partner"), F.greatest("block", "partner"))
    return replicated.withColumns(dict(zip(TILE_COLUMNS, tile_key))).drop("partner")
