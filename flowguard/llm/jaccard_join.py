"""Exact Jaccard self-join on word n-grams using rarest-first prefix filtering, reduced to connected components.

Document pairs are never materialised as rows, because one near-duplicate cluster may hold a third of the corpus.
Instead:

1. Sets that share a prefix shingle are packed into size-bounded blocks, with similar sets co-located,
   and each block is self-joined.
2. Blocks are joined on their prefix shingles. Each block is first joined only with its predecessor for each
   shingle, which connects a large cluster with work linear in its size.
3. The remaining block pairs are joined if they share a prefix shingle between sets that are not yet connected.

Each pair of sets maps to one pair of primary blocks and is verified there once, however many shingles they share.
An edge is skipped only if other edges already connect its endpoints.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.llm.block_joins import (
    POSTINGS_SCHEMA,
    count_across,
    join_across,
    join_within,
)
from flowguard.llm.components import find_component_roots, relabel
from flowguard.llm.execution import compute_bucket_count, stored, materialise_lookup
from flowguard.llm.shingles import build_sets_and_candidates
from flowguard.llm.survivors import doc_id_from_key, apply_dedup_decisions
from flowguard.runtime import local_frame, run_with_metrics

BLOCK_BYTES = 2 << 20
# Bytes added to each set's estimated size, so that the number of sets per block is bounded even for tiny sets.
_SET_OVERHEAD = 2048
_BLOCK_PAIRS_PER_TASK = 64
_LINKS = "left bigint, right bigint"


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id) per document.

    A document's shingle set is the distinct ``width``-word n-grams of its full text, after lowercasing A-Z and
    splitting on ASCII whitespace. Text with fewer words yields a single shingle. Two documents share an edge if
    the Jaccard similarity of their sets is greater than or equal to ``threshold``.

    Null or blank text has no shingles and no edges. Duplicate input rows each produce an output row. Rows that
    share an id are separate documents, and ``component_id`` is null only if every id in the component is null.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    decisions = _compute_dedup_decisions(documents, width, threshold, block_bytes)
    return decisions.select(
        doc_id_from_key("key").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key("first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the one row with the smallest id, unchanged, per :func:`cluster_near_duplicates` component.

    All rows with blank text are kept.
    """
    return apply_dedup_decisions(
        documents,
        _compute_dedup_decisions(documents, width, threshold, block_bytes).filter(
            "has_company"
        ),
    )


def count_similar_documents(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` (the number of similar documents) per document.

    Similarity and edge cases are handled as in :func:`cluster_near_duplicates`. Unlike that function, this one
    must verify every near-duplicate pair, so its runtime is quadratic in the size of the largest cluster.
    Exact duplicates add no verification cost.
    """
    exact_threshold = _exact(width, threshold)
    sets, candidates = build_sets_and_candidates(documents, width, exact_threshold)
    blocks = _self_join_blocks(candidates, exact_threshold, block_bytes)
    doc_counts = stored(sets.groupBy("set_id").count())
    postings = stored(_cross_block_postings(blocks))
    pairs = _pair_blocks_by_shingle(
        postings.withColumn("label", F.lit(None)), postings
    ).union(blocks.select("block", "block"))
    weighted_members = (
        _explode_block_members(blocks)
        .join(doc_counts, "set_id")
        .withColumn("label", F.col("count"))
    )
    partial_counts = _map_block_pairs(
        pairs,
        blocks,
        weighted_members,
        partial(count_across, exact_threshold),
        "set_id bigint, count bigint",
    )
    totals, _ = materialise_lookup(
        partial_counts.union(doc_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    n_links = F.expr("if(size > 0, n_links, 0)").alias("n_links")
    return sets.join(totals, "set_id").select(
        doc_id_from_key("key").alias("doc_id"), n_links
    )


def _exact(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _compute_dedup_decisions(
    documents: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    exact_threshold = _exact(width, threshold)
    sets, candidates = build_sets_and_candidates(documents, width, exact_threshold)
    labels = _label_components(
        _self_join_blocks(candidates, exact_threshold, block_bytes), exact_threshold
    )

    labelled = stored(
        relabel(sets, "set_id", materialise_lookup(labels.filter("set_id != label"))[0])
    )
    components = (
        labelled.filter("size > 0")
        .groupBy("set_id")
        .agg(F.min("key").alias("first"), F.count("*").alias("n"))
    )
    canonical_keys, _ = materialise_lookup(components.filter("n > 1").drop("n"))
    joined = labelled.join(canonical_keys, "set_id", "left")
    return joined.selectExpr(
        "key",
        "size",
        "coalesce(first, key) AS first",
        "first IS NOT NULL AS has_company",
    )


def _self_join_blocks(
    candidates: DataFrame, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Self-join each block and return one row per block with its ``sets``, their ``labels`` and prefix ``postings``."""
    member = F.struct("set_id", "size", "shingles", "frequencies", "at_home")
    grouped = (
        _assign_blocks(candidates, block_bytes)
        .repartition("anchor", "salt")
        .groupBy("anchor", "salt", "hub")
    )
    blocks = grouped.agg(F.collect_list(member).alias("sets")).selectExpr(
        "struct(anchor, salt) block", "hub", "sets"
    )
    schema = ", ".join(
        [
            *map(" ".join, blocks.dtypes),
            "labels array<bigint>",
            f"postings {POSTINGS_SCHEMA}",
        ]
    )
    return stored(
        blocks.mapInArrow(partial(join_within, threshold), schema).filter(
            "size(sets) > 0"
        )
    )


def _assign_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each set to a primary block by its first anchor, salting skewed anchors across several blocks.

    The ``hub`` is the most central set with that anchor and likely the original of the others. It is replicated
    to all of the anchor's salted blocks, because near-duplicates may be more similar to it than to one another.
    """
    anchored = candidates.withColumn("anchor", F.col("anchors")[0])
    estimated_bytes = F.sum(8 * F.col("size") + _SET_OVERHEAD)
    total_bytes = candidates.agg(estimated_bytes).first()[0] or 0
    bytes_per_task = total_bytes // compute_bucket_count(
        candidates.sparkSession, total_bytes, block_bytes
    )
    salt_counts = anchored.groupBy("anchor").agg(
        F.ceil(estimated_bytes / max(bytes_per_task, block_bytes // 8)).alias("salts")
    )
    hub_candidates = candidates.select(
        F.explode("anchors").alias("anchor"),
        F.struct("centrality", "set_id").alias("holder"),
    )
    hubs = hub_candidates.groupBy("anchor").agg(F.max("holder").set_id.alias("hub"))
    skewed_anchors, _ = materialise_lookup(
        salt_counts.filter("salts > 1").join(hubs, "anchor")
    )

    primary_salt = F.coalesce(F.pmod(F.xxhash64("set_id"), "salts"), F.lit(0))
    primary_assignments = anchored.join(skewed_anchors, "anchor", "left").withColumns(
        {"salt": primary_salt, "at_home": F.lit(True)}
    )
    salted_hubs = candidates.join(skewed_anchors, F.expr("set_id = hub")).selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    hub_replicas = salted_hubs.filter(
        (F.col("anchor") != F.col("anchors")[0]) | (F.col("salt") != primary_salt)
    )
    return primary_assignments.unionByName(
        hub_replicas.withColumn("at_home", F.lit(False))
    )


def _explode_block_members(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "block",
        F.posexplode(F.arrays_zip("sets.set_id", "labels")).alias("place", "member"),
    )
    return exploded.select("block", "place", "member.*").toDF(
        "block", "place", "set_id", "label"
    )


def _label_components(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each candidate's ``set_id`` with a ``label`` that uniquely identifies its connected component."""
    members = _explode_block_members(blocks)
    postings, metrics = run_with_metrics(_cross_block_postings(blocks), stored)

    def compute_roots(pairs: DataFrame) -> DataFrame:
        return find_component_roots(
            _map_block_pairs(
                pairs, blocks, members, partial(join_across, threshold), _LINKS
            )
        )

    if metrics["rows"]:
        adjacent_pairs = _pair_adjacent_blocks(postings)
        roots = compute_roots(adjacent_pairs)
        members, postings = stored(relabel(members, "label", roots)), stored(
            relabel(postings, "label", roots)
        )
        remaining_pairs = _pair_blocks_by_shingle(
            _exclude_largest_component(postings), postings
        ).subtract(adjacent_pairs)
        members = relabel(members, "label", compute_roots(remaining_pairs))
    return members.select("set_id", "label")


def _cross_block_postings(blocks: DataFrame) -> DataFrame:
    """Return the postings that can match another block.

    A shingle has at most two postings per block, regardless of the number of sets.
    """
    shingle_window = Window.partitionBy("shingle")
    in_several_blocks = F.min("block").over(shingle_window) != F.max("block").over(
        shingle_window
    )
    is_candidate = in_several_blocks & (
        F.col("reach") >= F.min("smallest").over(shingle_window)
    )
    postings = blocks.select("block", F.inline("postings"))
    return (
        postings.withColumn("contested", is_candidate)
        .filter("contested")
        .drop("contested")
    )


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    """Drop each shingle's largest component to avoid self-joining it. Only the other postings need to probe."""
    sizes = postings.dropna(subset="label").groupBy("shingle", "label").count()
    largest = sizes.groupBy("shingle").agg(
        F.max(F.struct("count", "label")).label.alias("label")
    )
    return postings.join(largest, ["shingle", "label"], "left_anti")


def _pair_adjacent_blocks(postings: DataFrame) -> DataFrame:
    """For each shingle, pair each block's largest component with that of the preceding block."""
    previous = F.lag("b").over(Window.partitionBy("shingle").orderBy("b.block"))
    return _filter_candidate_pairs(
        postings.filter("main")
        .select("shingle", F.struct("*").alias("b"))
        .withColumn("a", previous)
    )


def _pair_blocks_by_shingle(
    probe_postings: DataFrame, postings: DataFrame
) -> DataFrame:
    return _filter_candidate_pairs(
        probe_postings.alias("a").join(postings.alias("b"), "shingle")
    )


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Return distinct block pairs whose postings ``a`` and ``b`` pass the size filter and do not yet share a label."""
    size_compatible = posting_pairs.filter(
        "a.reach >= b.smallest AND b.reach >= a.smallest"
    )
    unconnected = size_compatible.filter(
        "a.block != b.block AND (a.label = b.label) IS NOT TRUE"
    )
    return unconnected.selectExpr(
        "least(a.block, b.block) AS left", "greatest(a.block, b.block) AS right"
    ).distinct()


def _map_block_pairs(
    pairs: DataFrame, blocks: DataFrame, members: DataFrame, task: Callable, schema: str
) -> DataFrame:
    """Run ``task`` on one row per block pair, holding both blocks' sets and labels and the first block's set count."""
    pair_sides = pairs.select(
        F.struct("left", "right").alias("pair"),
        F.explode(F.array("left", "right")).alias("block"),
    )
    pair_sides, side_count = materialise_lookup(pair_sides)
    if not side_count:
        return local_frame(pairs.sparkSession, [], schema)
    ordered_labels = F.array_sort(
        F.collect_list(F.struct("place", "label"))
    ).label.alias("labels")
    labels = (
        members.join(pair_sides, "block", "left_semi")
        .groupBy("block")
        .agg(ordered_labels)
    )
    labelled_blocks = (
        blocks.select("block", "sets")
        .join(pair_sides, "block", "left_semi")
        .join(labels, "block")
        .join(pair_sides, "block")
    )
    num_partitions = compute_bucket_count(
        pairs.sparkSession, side_count // 2, _BLOCK_PAIRS_PER_TASK
    )
    paired_blocks = (
        labelled_blocks.repartition(num_partitions, "pair")
        .groupBy("pair")
        .agg(F.collect_list(F.struct("sets", "labels")).alias("two"))
    )
    flattened = paired_blocks.selectExpr(
        "flatten(two.sets) AS sets",
        "flatten(two.labels) AS labels",
        "size(two[0].labels) AS left",
    )
    return flattened.mapInArrow(task, schema)
