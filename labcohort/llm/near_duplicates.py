"""Near-duplicate document detection using MinHash LSH, with odd sketches to filter candidates.

1. Documents with identical shingle sets are deduplicated, and the rest are bucketed by LSH band.
2. Each bucket is split into bounded blocks, in which the sketches select a spanning forest of
   candidate pairs. These are verified on the full sets and merged into connected components. The
   cost is linear regardless of group size.
3. A bucket remains unresolved if it had multiple blocks or a false positive. In those buckets, all
   pairs from different components are also compared, in tiles. Bucket sizes are never capped.
4. Boilerplate shared by many texts fills buckets with documents that do not match. Before tiling,
   documents are pruned if their exclusive shingles rule out any match within the bucket.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from labcohort.llm.batches import map_groups, map_texts, text_or_empty, iter_text_slices
from labcohort.llm.odd_sketches import SKETCH_SCHEMA, Sketcher, to_utf8_bytes
from labcohort.operators.components import connected_components
from labcohort.operators.joins import null_safe_join
from labcohort.operators.sizing import broadcast_if_small
from labcohort.storage.scratch import stage

_TILE_KEYS = ("bucket", "low_block", "high_block")
_PAIR_KEYS = ["doc_id", "other_id"]


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, block_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_words`` words, stored as 64-bit hashes; a shorter text is a single shingle.
    Two documents match if the Jaccard similarity of their sets is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component of matches, and that document is
    marked ``kept``. There are no false positives; the false negative rate for a pair exactly at the
    threshold is about 1 in 100,000. ``block_rows`` bounds per-task memory and does not affect the
    result.

    Rows with a null, empty or blank text, or a null id, match nothing and are kept. Rows with the
    same id each produce an output row and share one component. Texts are not truncated. Empty input
    produces an empty result, and other columns are ignored.
    """
    sketcher = Sketcher(shingle_words, percent)
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = stage(map_texts(docs, sketcher.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.dropna(subset=["doc_id", "digest"])
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "odd", "parity")
    ]
    unique_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )
    canonical_ids = broadcast_if_small(
        unique_sketches.select("digest", col("doc_id").alias("other_id"))
    )
    exact_matches = null_safe_join(valid_sketches, canonical_ids, ["digest"]).select(
        *_PAIR_KEYS
    )

    members = stage(_get_bucket_members(unique_sketches))
    candidates = stage(
        _find_candidate_pairs(
            _split_into_blocks(members, block_rows),
            unique_sketches,
            sketcher,
            forest=True,
        )
    )
    tested_pairs = stage(_test(candidates, docs, sketcher))
    components = _find_components(
        exact_matches.union(tested_pairs.filter("linked").select(*_PAIR_KEYS))
    )

    unresolved = _get_unresolved_members(members, candidates, tested_pairs, block_rows)
    unresolved = stage(_add_component_id(unresolved, components))
    skewed_buckets = stage(
        _summarize_bucket_components(unresolved)
        .filter(col("outsiders") > block_rows)
        .select("bucket")
    )
    if not skewed_buckets.isEmpty():
        unresolved = stage(
            _prune_unmatchable_members(unresolved, skewed_buckets, docs, sketcher)
        )
    tiles = _tiles_across_components(unresolved, block_rows)
    untested_pairs = stage(
        _find_candidate_pairs(tiles, unique_sketches, sketcher, forest=False).join(
            tested_pairs, _PAIR_KEYS, "left_anti"
        )
    )
    if not untested_pairs.isEmpty():
        new_matches = stage(
            _test(untested_pairs, docs, sketcher).filter("linked").select(*_PAIR_KEYS)
        )
        if not new_matches.isEmpty():
            components = _find_components(new_matches.union(components))

    labelled = _add_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows whose id ``near_duplicate_groups`` marks ``kept``, preserving all columns."""
    duplicate_ids = stage(
        near_duplicate_groups(docs, **options).filter(~col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``size`` for buckets with more than one member.

    Buckets with identical members are deduplicated.
    """
    entries = sketches.select(explode("bands").alias("bucket"), "doc_id")
    buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("doc_id")).alias("members"))
        .filter(col("size") > 1)
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    return entries.join(broadcast_if_small(stage(buckets)), "bucket")


def _split_into_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each bucket into blocks, salting large buckets twice so that blocks overlap."""
    n_blocks = ceil(col("size") / block_rows)
    salted = members.withColumn(
        "deal", explode(sequence(lit(0), (n_blocks > 1).cast("int")))
    )
    block = col("deal") * n_blocks + pmod(
        xxhash64("doc_id", "bucket", "deal"), n_blocks
    )
    return _assign_tiles(salted.withColumn("component_id", col("doc_id")), block, block)


def _get_unresolved_members(
    members: DataFrame, candidates: DataFrame, tested_pairs: DataFrame, block_rows: int
) -> DataFrame:
    false_positives = candidates.join(
        broadcast_if_small(tested_pairs.filter(~col("linked"))), _PAIR_KEYS, "left_semi"
    )
    is_large = col("size") > block_rows
    members_to_recheck = members.filter(~is_large).join(
        broadcast_if_small(false_positives), "bucket", "left_semi"
    )
    return members.filter(is_large).unionByName(members_to_recheck).drop("size")


def _summarize_bucket_components(members: DataFrame) -> DataFrame:
    """Summarize each bucket that spans multiple components.

    ``main`` is the largest component, and ``outsiders`` is the number of members outside it.
    """
    component_sizes = members.groupBy("bucket", "component_id").agg(
        count("*").alias("rows")
    )
    main_component = F.max(struct("rows", "component_id")).alias("main")
    n_outside_main = (F.sum("rows") - F.max("rows")).alias("outsiders")
    return (
        component_sizes.groupBy("bucket")
        .agg(main_component, n_outside_main)
        .filter(col("outsiders") > 0)
    )


def _prune_unmatchable_members(
    members: DataFrame, skewed_buckets: DataFrame, docs: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Remove members of ``skewed_buckets`` that cannot match any document in the same bucket.

    A document's exclusive (``own``) shingles are never in an intersection, and those of the other
    document add to the union. This gives an upper bound on the Jaccard similarity.
    """
    skewed_buckets = broadcast_if_small(skewed_buckets)
    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    shingle_counts = stage(
        _count_exclusive_shingles(
            _select_texts_by_id(docs, skewed_members.select("doc_id")), sketcher
        )
    )
    skewed_members = skewed_members.join(
        broadcast_if_small(shingle_counts), "doc_id", "left"
    ).fillna(0, ["own", "n_shingles"])
    min_exclusive = stage(
        skewed_members.groupBy("bucket").agg(F.min("own").alias("fewest_own"))
    )
    max_intersection = col("n_shingles") - col("own")
    min_union = col("n_shingles") + col("fewest_own")
    skewed_members = null_safe_join(
        skewed_members, broadcast_if_small(min_exclusive), ["bucket"]
    )
    matchable = skewed_members.filter(
        100 * max_intersection >= sketcher.percent * min_union
    ).select(members.columns)
    return members.join(skewed_buckets, "bucket", "left_anti").unionByName(matchable)


def _count_exclusive_shingles(texts: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Count each text's shingles (``n_shingles``) and those found in no other text (``own``).

    Texts with no exclusive shingles or with a duplicate id are omitted.
    """

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [
            sketcher.shingles(text).view(np.int64) for text in to_utf8_bytes(batch)
        ]
        return [pa.array(shingle_sets, pa.list_(pa.int64()))]

    doc_cols = ("doc_id", "n_shingles")
    duplicate_ids = stage(texts.groupBy("doc_id").count().filter(col("count") > 1))
    return (
        map_texts(texts, compute_shingles, "shingles array<bigint>")
        .withColumn("n_shingles", size("shingles").cast("bigint"))
        .select(*doc_cols, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("texts"), *(F.min(name).alias(name) for name in doc_cols))
        .filter(col("texts") == 1)
        .groupBy(*doc_cols)
        .agg(count("*").alias("own"))
        .join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    )


def _tiles_across_components(members: DataFrame, block_rows: int) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, except pairs within its largest component."""
    n_main_blocks = ceil(col("main.rows") / block_rows)
    n_other_blocks = ceil(col("outsiders") / block_rows)
    is_main = col("component_id") == col("main.component_id")
    doc_hash = xxhash64("doc_id")
    block = when(is_main, n_other_blocks + pmod(doc_hash, n_main_blocks)).otherwise(
        pmod(doc_hash, n_other_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    joined = null_safe_join(
        members, broadcast_if_small(_summarize_bucket_components(members)), ["bucket"]
    )
    return _assign_tiles(
        joined.withColumn("partner", explode(paired_blocks)), block, col("partner")
    )


def _assign_tiles(members: DataFrame, block: Column, paired_block: Column) -> DataFrame:
    return members.select(
        "bucket",
        least(block, paired_block).alias("low_block"),
        greatest(block, paired_block).alias("high_block"),
        block.alias("block"),
        "doc_id",
        "component_id",
    )


def _find_candidate_pairs(
    tiles: DataFrame, sketches: DataFrame, sketcher: Sketcher, forest: bool
) -> DataFrame:
    """Return each tile's candidate pairs, reduced to a spanning forest if ``forest`` is set."""
    tile_sketches = tiles.join(
        broadcast_if_small(sketches.drop("digest", "bands")), "doc_id"
    )
    compare = partial(_compare_tile, sketcher, forest)
    return map_groups(
        tile_sketches,
        _TILE_KEYS,
        compare,
        "bucket bigint, doc_id bigint, other_id bigint",
    )


def _compare_tile(
    sketcher: Sketcher, forest: bool, tile: pa.RecordBatch
) -> list[np.ndarray]:
    tile = tile.take(np.lexsort([tile["doc_id"], tile["block"]]))
    bucket, low_block, high_block, block, ids, component_ids = (
        tile[name].to_numpy()
        for name in (*_TILE_KEYS, "block", "doc_id", "component_id")
    )
    block_indices = np.flatnonzero(block == low_block), np.flatnonzero(
        block == high_block
    )
    left, right = sketcher.likely_pairs(tile, *block_indices, component_ids)
    selected = _build_spanning_forest(left, right, len(tile)) if forest else slice(None)
    pair_ids = ids[left[selected]], ids[right[selected]]
    return [bucket[left[selected]], np.minimum(*pair_ids), np.maximum(*pair_ids)]


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> list[int]:
    """Return the edge indices of a spanning forest, preferring earlier edges (Boruvka's algorithm)."""
    tree_ids = np.arange(n_nodes)
    edges = np.arange(len(src))
    forest_edges = []
    while len(edges := edges[tree_ids[src[edges]] != tree_ids[dst[edges]]]):
        min_edges = np.full(n_nodes, len(src))
        np.minimum.at(min_edges, tree_ids[src[edges]], edges)
        np.minimum.at(min_edges, tree_ids[dst[edges]], edges)
        for edge in set(min_edges.tolist()) - {len(src)}:
            tree_ids[tree_ids == tree_ids[src[edge]]] = tree_ids[dst[edge]]
            forest_edges.append(edge)
    return forest_edges


def _select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Select only the texts with the given ids, to avoid shuffling the rest."""
    ids = stage(ids.distinct())
    selected_docs = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return stage(selected_docs.select("doc_id", text_or_empty().alias("text")))


def _test(pairs: DataFrame, docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Verify each distinct pair on its full shingle sets, flagging matches in ``linked``.

    Texts are never broadcast, because their size on disk is a poor estimate of their size in memory.
    """
    texts = _select_texts_by_id(
        docs, pairs.select(explode(array(*_PAIR_KEYS)).alias("doc_id"))
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_shingles = lru_cache(64)(sketcher.shingles)
        for batch, doc_texts in iter_text_slices(batches):
            shingle_sets = (
                map(cached_shingles, to_utf8_bytes(column))
                for column in (doc_texts, batch["other_text"])
            )
            is_match = pa.array(map(sketcher.linked, *shingle_sets), pa.bool_())
            yield batch.select(_PAIR_KEYS).append_column("linked", is_match)

    return (
        pairs.select(*_PAIR_KEYS)
        .distinct()
        .join(texts.hint("merge"), "doc_id")
        .join(texts.toDF("other_id", "other_text").hint("merge"), "other_id")
        .mapInArrow(verify_pairs, "doc_id bigint, other_id bigint, linked boolean")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges, *_PAIR_KEYS).toDF("doc_id", "component_id")


def _add_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))
