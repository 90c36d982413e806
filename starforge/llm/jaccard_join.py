"""Exact Jaccard self-join on word shingles using adaptive prefix filtering.

Shingles are sorted in a global order, rarest first. Two sets that meet the threshold share one
shingle within short prefixes, two within prefixes that are one longer, and so on (Wang, Li and
Feng, SIGMOD 2012). Each document uses the prefix length with the lowest estimated cost.

When only groups are needed, documents already in the same component are not compared, so the cost
of a large near-duplicate cluster is linear in its size rather than quadratic. Documents just below
the threshold are still checked against the whole cluster, but positional filtering prunes most of
those pairs.
"""

import functools
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import (
    is_run_start,
    build_list_array,
    sizes_to_offsets,
    map_text_batches,
    get_parent_indices,
    concat_ranges,
)
from starforge.llm.corpus import (
    digest,
    deduplicate_by_key,
    find_exact_duplicates,
    find_connected_components,
    step,
    text_bytes,
)
from starforge.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from starforge.llm.words import mix64, split_words, hash_windows
from starforge.operators.joins import lookup

# Maximum number of prefix matches that a document can require.
_MAX_REQUIRED_MATCHES = 4
# Reading one posting costs about as much as verifying this many shingles.
_PROBE_COST = 20
# The global order samples 1 in _ORDER_THINNING shingle occurrences. A shingle is frequent if it is
# sampled at least _FREQUENT times.
_ORDER_THINNING, _FREQUENT = 8, 3
# The frequency sketch uses one byte per cell, is built in pages and takes at most 32 MB.
_CELLS_PER_SHINGLE = 16
_PAGE_CELLS = 1 << 13
_MOST_PAGES = 1 << 12
# Approximate shingle limit per block, and expected number of pivots shared by a group's blocks.
_BLOCK_SHINGLES, _PIVOTS = 1_000_000, 8


class _Candidates(NamedTuple):
    """Prefix filter output: the candidate group ``members`` to verify and their shingle ``sets``."""

    least: Fraction
    prefixes: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    long_list: int = 64,
    block_docs: int = 400,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected
    component. See `shingles` for how sets are built; an empty set matches nothing. The threshold is
    compared as an exact fraction. Rows with a null id are dropped, and ids are deduplicated.

    ``long_list`` and ``block_docs`` only affect performance. Posting lists longer than
    ``long_list`` are never expanded into pairs, and each task verifies blocks of about
    ``block_docs`` documents.
    """
    min_jaccard, prefixes, duplicates, members, sets = _generate_candidates(
        docs, shingle_words, threshold, long_list
    )
    components = _find_components(
        _with_block_shares(members, block_docs), sets, min_jaccard
    )

    nodes = prefixes.join(duplicates, "doc_id", "left").select(
        "doc_id", "size", F.coalesce("original", "doc_id").alias("node")
    )
    return lookup(step(nodes), components, ["node"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "node").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    long_list: int = 64,
    block_docs: int = 400,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and exact duplicates, using the rules of `find_near_duplicate_groups`.

    Each pair of distinct texts has the smallest id of each text, ``a`` < ``b``, and a
    ``similarity``. The duplicates map every other ``doc_id`` of a non-blank text to that smallest
    id, ``original``.
    """
    min_jaccard, _, duplicates, members, sets = _generate_candidates(
        docs, shingle_words, threshold, long_list
    )
    members = _with_block_shares(members, block_docs)
    n_blocks = F.col("n_blocks")
    group_sizes = step(
        members.groupBy("group").agg(F.ceil(F.sum("share")).alias("n_blocks"))
    )
    sized_members = members.join(group_sizes, "group").withColumn(
        "component_id", F.col("doc_id")
    )
    tiles = replicate_to_tiles(
        sized_members, F.pmod(F.xxhash64("doc_id"), n_blocks), n_blocks, n_blocks
    )
    pairs = _verify_candidates(
        tiles,
        sets,
        min_jaccard,
        _Tile.all_links,
        "a bigint, b bigint, similarity double",
    )
    return pairs.distinct(), duplicates.select("doc_id", "original")


def shingles(n_words: int) -> Column:
    """Return the sorted 64-bit hashes of the distinct ``n_words``-word shingles in ``text``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``n_words`` words becomes a single shingle, and a null or blank text has none.
    """

    def shingle_batch(texts: pa.Array) -> tuple:
        return (_build_shingle_sets(texts, n_words),)

    return map_text_batches(shingle_batch, "shingles array<bigint>", text_bytes())[
        "shingles"
    ]


def _build_shingle_sets(texts: pa.Array, n_words: int) -> pa.ListArray:
    words = split_words(pc.ascii_lower(texts.cast(pa.string(), safe=False)))
    padded_offsets = words.offsets + n_words * np.arange(len(texts) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.window_counts(n_words), words.counts > 0)
    hashes = hash_windows(padded, n_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ].view(np.int64)
    offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = is_run_start(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return build_list_array(sizes_to_offsets(is_distinct)[offsets], hashes[is_distinct])


def _generate_candidates(
    docs: DataFrame, shingle_words: int, threshold: float, long_list: int
) -> _Candidates:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and shingles need a word"
        )
    docs = deduplicate_by_key(docs.select("doc_id", "text"))
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    prefixes = _build_prefixes(docs, shingle_words, min_jaccard)
    duplicates = find_exact_duplicates(
        prefixes.filter(F.col("size") > 0).select("doc_id", "digest")
    )

    postings = _build_shared_postings(prefixes.join(duplicates, "doc_id", "left_anti"))
    required = step(_choose_required_matches(postings, min_jaccard))
    members = _build_candidate_groups(postings, required, min_jaccard, long_list)
    candidate_prefixes = prefixes.join(
        members.select("doc_id").distinct().join(required, "doc_id"), "doc_id"
    )
    sets = docs.join(candidate_prefixes, "doc_id").select(
        "doc_id",
        "slack",
        "prefix",
        "required",
        shingles(shingle_words).alias("shingles"),
    )
    return _Candidates(min_jaccard, prefixes, duplicates, members, step(sets))


def _build_prefixes(
    docs: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Compute each set's ``size``, ``slack`` (how many shingles a match may lack) and ``prefix``.

    Any global order gives the same result. Sorting by `_build_frequency_sketch` estimate, then by
    hash, keeps the posting lists short. Each set is sorted in the task that reads its text, so
    neither has to be shuffled for the sort.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(
        _build_frequency_sketch(docs, shingle_words)
    )

    def extract_prefixes(texts: pa.Array) -> tuple:
        sets = _build_shingle_sets(texts, shingle_words)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy().astype(np.int64)
        log_counts = sketch.value[hashes % len(sketch.value)]
        order = np.argsort(get_parent_indices(sets) << 8 | log_counts, kind="stable")
        sizes = np.diff(offsets)
        slack = (
            sizes
            * (min_jaccard.denominator - min_jaccard.numerator)
            // min_jaccard.denominator
        )
        lengths = np.minimum(slack + _MAX_REQUIRED_MATCHES, sizes)
        prefix_indices = order[concat_ranges(offsets[:-1], lengths)]
        return (
            sizes,
            slack,
            build_list_array(sizes_to_offsets(lengths), hashes[prefix_indices]),
        )

    prefix_struct = map_text_batches(
        extract_prefixes, "size bigint, slack int, prefix array<bigint>", text_bytes()
    )
    rows = docs.select(
        "doc_id", digest(text_bytes()).alias("digest"), prefix_struct.alias("found")
    )
    prefixes = step(rows.select("doc_id", "digest", "found.*"))
    sketch.destroy()
    return prefixes


def _build_frequency_sketch(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Build a frequency sketch indexed by shingle hash modulo the sketch length.

    Each cell holds the log-scaled count of its most frequent shingle, or 0 if none is frequent, so
    hash collisions never make a frequent shingle look rare. They can make a rare shingle look
    frequent, which only means that another shingle replaces it in a prefix.
    """
    frequent = _find_frequent_shingles(docs, shingle_words)
    n_pages = min(frequent.count() * _CELLS_PER_SHINGLE // _PAGE_CELLS + 1, _MOST_PAGES)
    cell = F.pmod("shingle", F.lit(n_pages * _PAGE_CELLS)).alias("cell")
    log_counts = frequent.groupBy(cell).agg(
        F.ceil(4 * F.log2(F.max("count"))).alias("grade")
    )

    def build_page(rows: pa.Table) -> pa.Table:
        page = np.zeros(_PAGE_CELLS, np.uint8)
        page[rows["cell"].to_numpy() % _PAGE_CELLS] = rows["grade"].to_numpy()
        return pa.table({"page": rows["page"][:1], "grades": [page.tobytes()]})

    by_page = log_counts.withColumn(
        "page", F.floor(F.col("cell") / _PAGE_CELLS)
    ).groupBy("page")
    sketch = np.zeros((n_pages, _PAGE_CELLS), np.uint8)
    for page, page_bytes in by_page.applyInArrow(
        build_page, "page bigint, grades binary"
    ).collect():
        sketch[page] = np.frombuffer(page_bytes, np.uint8)
    return sketch.ravel()


def _find_frequent_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each frequent ``shingle`` with its ``count`` in a sample of all shingle occurrences."""

    def sample_shingles(texts: pa.Array, salts: pa.Array) -> tuple:
        sets = _build_shingle_sets(texts, shingle_words)
        hashes = sets.values.to_numpy()
        salted_hashes = mix64(
            (hashes ^ salts.to_numpy()[get_parent_indices(sets)]).view(np.uint64)
        )
        sampled = np.flatnonzero(salted_hashes % _ORDER_THINNING == 0)
        return (
            build_list_array(np.searchsorted(sampled, sets.offsets), hashes[sampled]),
        )

    sample = map_text_batches(
        sample_shingles, "drawn array<bigint>", text_bytes(), F.xxhash64("doc_id")
    )
    counts = (
        docs.select(F.explode(sample["drawn"]).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    return step(counts.filter(F.col("count") >= _FREQUENT))


def _build_shared_postings(prefixes: DataFrame) -> DataFrame:
    """Build inverted index postings for shingles that occur in more than one prefix.

    ``level`` is the minimum number of required matches at which the shingle is in its document's
    prefix. ``n_docs`` is the length of the posting list and ``owner`` is its smallest id.
    """
    postings = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    level = F.greatest(F.col("place") - F.col("slack") + 1, F.lit(1))
    postings = postings.select("shingle", "doc_id", "size", level.alias("level"))
    list_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )
    return step(postings.join(step(list_stats.filter(F.col("n_docs") > 1)), "shingle"))


def _choose_required_matches(postings: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Choose each document's ``required`` number of prefix matches to minimize estimated cost.

    A longer prefix reads more postings but needs more matches to produce a candidate. A document
    cannot require more matches than the minimum overlap implied by the threshold.
    """

    def estimate_cost(matches: int) -> Column:
        in_prefix = F.col("level") <= matches
        n_postings = F.sum(F.when(in_prefix, F.col("n_docs") - 1).otherwise(0))
        n_candidates = F.when(
            F.count_if(in_prefix) >= matches, n_postings / matches
        ).otherwise(0)
        cost = n_postings * _PROBE_COST + n_candidates * F.col("size")
        is_valid = (matches - 1) * min_jaccard.denominator < F.col(
            "size"
        ) * min_jaccard.numerator
        return F.when(
            is_valid, F.struct(cost.alias("cost"), F.lit(matches).alias("matches"))
        )

    cheapest = F.least(*map(estimate_cost, range(1, _MAX_REQUIRED_MATCHES + 1)))[
        "matches"
    ]
    return (
        postings.groupBy("doc_id", "size").agg(cheapest.alias("required")).drop("size")
    )


def _build_candidate_groups(
    postings: DataFrame, required: DataFrame, min_jaccard: Fraction, long_list: int
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``size`` such that every candidate pair shares a group.

    A group is keyed by the ``owner`` of a posting list that contains its pairs. Near-duplicates
    have few distinct owners, so a set is replicated to a few groups rather than once per pair.
    """
    short_lists = postings.filter(F.col("n_docs") <= long_list)
    probes = short_lists.join(required, "doc_id").filter(
        F.col("level") <= F.col("required")
    )
    index = short_lists.select(
        "shingle", F.struct("doc_id", "size", "level").alias("other")
    )
    sizes = (F.col("size"), F.col("other.size"))
    matches = probes.join(index, "shingle").filter(
        (F.col("other.doc_id") < F.col("doc_id"))
        & (F.col("other.level") <= F.col("required"))
        & (
            F.least(*sizes) * min_jaccard.denominator
            >= F.greatest(*sizes) * min_jaccard.numerator
        )
    )
    other_cols = (
        F.col("other.doc_id").alias("other_id"),
        F.col("other.size").alias("other_size"),
    )
    pairs = matches.groupBy("doc_id", "size", "required", *other_cols).agg(
        F.count("*").alias("matches"), F.min("owner").alias("group")
    )
    endpoints = F.stack(F.lit(2), "doc_id", "size", "other_id", "other_size").alias(
        "doc_id", "size"
    )
    pair_members = pairs.filter(F.col("matches") >= F.col("required")).select(
        "group", endpoints
    )
    long_list_members = postings.filter(F.col("n_docs") > long_list).select(
        "owner", "doc_id", "size"
    )
    return step(pair_members.union(long_list_members).distinct())


def _with_block_shares(members: DataFrame, block_docs: int) -> DataFrame:
    """Add ``share``, the fraction of a block that each member occupies."""
    share = F.greatest(F.col("size") / _BLOCK_SHINGLES, F.lit(1 / block_docs))
    return members.withColumn("share", share)


def _verify_candidates(
    tiles: DataFrame,
    sets: DataFrame,
    min_jaccard: Fraction,
    verify_tile: Callable,
    schema: str,
) -> DataFrame:
    """Join tile members to their shingle sets and apply ``verify_tile`` to each `_Tile`."""
    tile_sets = tiles.select(
        "group", *TILE_COLUMNS, "block", "doc_id", "component_id"
    ).join(sets, "doc_id")
    by_tile = tile_sets.groupBy("group", *TILE_COLUMNS)
    return step(
        by_tile.applyInArrow(lambda rows: verify_tile(_Tile(rows, min_jaccard)), schema)
    )


def _find_components(
    members: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find the connected components formed by similar pairs within the candidate groups.

    The first pass joins each block with itself and its group's pivots, which connects most of a
    cluster. The second compares only members outside a group's largest component across blocks.
    """
    member_hash = F.xxhash64("group", "doc_id")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _verify_candidates(
            tiles, sets, min_jaccard, _Tile.spanning_links, "a bigint, b bigint"
        )

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("n_docs"), F.ceil(F.sum("share")).alias("n_blocks")
    )
    multi_block_groups = step(group_sizes.filter(F.col("n_blocks") > 1))
    is_pivot = F.pmod(F.xxhash64(member_hash), "n_docs") < _PIVOTS
    blocks = F.when(is_pivot, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array(F.coalesce(F.pmod(member_hash, "n_blocks"), F.lit(0)))
    )
    block_members = members.join(multi_block_groups, "group", "left").withColumn(
        "block", F.explode(blocks)
    )
    self_join_cols = {
        **dict.fromkeys(TILE_COLUMNS, F.col("block")),
        "component_id": F.col("doc_id"),
    }
    intra_block_edges = find_edges(block_members.withColumns(self_join_cols))
    components = find_connected_components(intra_block_edges)
    if multi_block_groups.isEmpty():
        return components

    labeled = members.join(multi_block_groups, "group", "left_semi").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = step(
        labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    cross_component_edges = find_edges(
        _build_cross_component_tiles(labeled, member_hash)
    )
    if cross_component_edges.isEmpty():
        return components
    return find_connected_components(components.union(cross_component_edges))


def _build_cross_component_tiles(members: DataFrame, draw: Column) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with the whole group."""
    component_sizes = members.groupBy("group", "component_id").agg(
        F.sum("share").alias("share")
    )
    layout = component_sizes.groupBy("group").agg(
        F.max(F.struct("share", "component_id"))["component_id"].alias("largest"),
        F.ceil(F.sum("share") - F.max("share")).alias("n_open"),
        F.ceil(F.max("share")).alias("n_closed"),
    )
    n_open = F.col("n_open")
    n_closed = F.col("n_closed")
    in_largest = F.col("component_id") == F.col("largest")
    block = F.when(in_largest, n_open + F.pmod(draw, n_closed)).otherwise(
        F.pmod(draw, n_open)
    )
    sized_members = members.join(step(layout.filter(n_open > 0)), "group")
    return replicate_to_tiles(sized_members, block, n_open, n_open + n_closed)


class _Tile:
    """The shingle sets of one or two blocks, with an inverted index of their prefixes."""

    def __init__(self, rows: pa.Table, min_jaccard: Fraction):
        rows = rows.sort_by("doc_id").combine_chunks()
        self.least = min_jaccard
        self.ids, self.blocks, self.slack, self.required = (
            rows[name].to_numpy() for name in ("doc_id", "block", "slack", "required")
        )
        self.components = rows["component_id"].to_numpy().astype(np.int64)
        self.sets = rows["shingles"].to_numpy()
        self.prefixes = rows["prefix"].to_numpy()
        self.sizes = pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)

        prefix_hashes = np.concatenate(self.prefixes)
        doc_indices = get_parent_indices(rows["prefix"])
        order = np.argsort(prefix_hashes)
        self.listed = prefix_hashes[order]
        self.holders = doc_indices[order]
        positions = concat_ranges(0, np.bincount(doc_indices))[order]
        self.levels = positions + 1 - self.slack[self.holders]

        # Positional filter: the first shingle that two similar sets share is in both prefixes, so
        # its position gives an upper bound on their overlap.
        is_first = is_run_start(self.listed)
        is_match = ~(is_first & np.roll(is_first, -1))
        matched = self.holders[is_match]
        self.most_shared = np.zeros_like(self.sizes)
        np.maximum.at(
            self.most_shared, matched, self.sizes[matched] - positions[is_match]
        )

    def spanning_links(self) -> pa.Table:
        """Merge components and return an edge from each relabeled document to its new component id."""
        components = self.components.copy()
        for doc in range(len(self.ids)):
            for neighbors in self._partners(doc, components):
                to_merge = components[[doc, *neighbors]]
                components[np.isin(components, to_merge)] = to_merge.min()
        changed = components != self.components
        return pa.table(
            {"a": self.ids[changed].astype(np.int64), "b": components[changed]}
        )

    def all_links(self) -> pa.Table:
        """Return every pair that meets the threshold, with its Jaccard similarity."""
        left, right, similarities = [], [], []
        for doc in range(len(self.ids)):
            if len(candidates := self._candidates(doc)):
                overlaps = self._overlaps(doc, candidates)
                is_similar = self._reaches(overlaps, doc, candidates)
                candidates = candidates[is_similar]
                overlaps = overlaps[is_similar]
                left.extend(candidates)
                right.extend([doc] * len(candidates))
                similarities.extend(
                    overlaps / (self.sizes[doc] + self.sizes[candidates] - overlaps)
                )
        ids = self.ids.astype(np.int64)
        return pa.table(
            {"a": ids[left], "b": ids[right], "similarity": np.array(similarities)}
        )

    def _partners(self, doc: int, components: np.ndarray) -> Iterator[np.ndarray]:
        """Verify candidates in growing batches and yield matches, skipping any already connected."""
        pending, batch_size = self._candidates(doc), 1
        while len(pending := pending[components[pending] != components[doc]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            if len(
                neighbors := batch[
                    self._reaches(self._overlaps(doc, batch), doc, batch)
                ]
            ):
                yield neighbors

    def _candidates(self, doc: int) -> np.ndarray:
        """Return the indices of earlier documents that pass the positional and prefix filters."""
        max_overlaps = np.minimum(self.most_shared[:doc], self.most_shared[doc])
        candidates = np.flatnonzero(self._reaches(max_overlaps, doc, np.arange(doc)))
        if self.blocks.min() < self.blocks.max():
            candidates = candidates[self.blocks[candidates] != self.blocks[doc]]
        if not len(candidates):
            return candidates
        required = self.required[doc]
        search = functools.partial(
            np.searchsorted,
            self.listed,
            self.prefixes[doc][: self.slack[doc] + required],
        )
        postings = concat_ranges(search("left"), search("right") - search("left"))
        matched = self.holders[postings[self.levels[postings] <= required]]
        return candidates[np.bincount(matched, minlength=doc)[candidates] >= required]

    def _overlaps(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        doc_hashes = self.sets[doc]
        candidate_hashes = np.concatenate(self.sets[candidates])
        is_shared = (
            doc_hashes.take(np.searchsorted(doc_hashes, candidate_hashes), mode="clip")
            == candidate_hashes
        )
        return np.add.reduceat(
            is_shared, sizes_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )

    def _reaches(
        self, overlaps: np.ndarray, doc: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self.sizes[doc] + self.sizes[candidates] - overlaps
        return overlaps * self.least.denominator >= union_sizes * self.least.numerator
