import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from flowguard.llm import jaccard_join, shingles
from flowguard.llm.components import find_component_roots
from flowguard.llm.jaccard_join import (
    drop_near_duplicates,
    count_similar_documents,
    cluster_near_duplicates,
)
from flowguard.llm.prefix_filter import PrefixIndex
from flowguard.runtime import local_frame
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import rows


def label_connected_components(sets, threshold):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and overlap >= threshold * (len(left) + len(right) - overlap)
            and labels[i] != labels[j]
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def build_shingle_sets(records, width):
    tokenized = [(text or "").encode().lower().split() for _, text in records]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]


def brute_force_clusters(records, width, threshold):
    sets = build_shingle_sets(records, width)
    labels = label_connected_components(sets, Fraction(str(threshold)))
    labelled_ids = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(records, labels)
        if doc_id is not None
    )
    min_id_by_label = {label: doc_id for doc_id, label in reversed(labelled_ids)}
    return Counter(
        (doc_id, len(shingle_set), min_id_by_label.get(label))
        for (doc_id, _), shingle_set, label in zip(records, sets, labels)
    )


def make_near_duplicates(seed):
    """Generate chains and stars of near-duplicates above and below the threshold, many with a shared footer."""
    rng, texts = random.Random(seed), []
    for group_id, group_size in enumerate((150, 40, 20, 8, 4, 2, 2, 2, 1, 1)):
        variants = [
            make_text(rng.randint(30, 120), group_id).split()
            + make_text(30, 99).split() * (group_id % 2)
        ]
        while len(variants) < group_size:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                start = rng.randrange(len(words))
                words[start : start + rng.randint(0, 3)] = make_text(
                    rng.randint(0, 2), rng.random()
                ).split()
            variants.append(words)
        texts.extend(map(" ".join, variants))
    rng.shuffle(texts)
    return list(enumerate(texts))


def build_prefix_index(sets, threshold):
    counts = Counter(shingle for shingle_set in sets for shingle in shingle_set)
    shared = [
        sorted(
            (counts[shingle], shingle) for shingle in shingle_set if counts[shingle] > 1
        )
        for shingle_set in sets
    ]
    frequencies, sorted_shingles = np.array(sum(shared, []), int).reshape(-1, 2).T
    offsets = np.cumsum([0, *map(len, shared)])
    return PrefixIndex(
        np.array(list(map(len, sets))), sorted_shingles, frequencies, offsets, threshold
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(7, 10), Fraction(17, 20), Fraction(1)]
)
def test_prefix_index_matches_brute_force_on_random_sets(threshold):
    rng = random.Random(4)
    for _ in range(150):
        universe = range(rng.randint(4, 60))
        sets = [
            set(rng.sample(universe, rng.randint(1, len(universe)))) for _ in range(12)
        ]
        set_ids = np.arange(len(sets))
        assert build_prefix_index(sets, threshold).merge_labels(
            set_ids, set_ids
        ).tolist() == label_connected_components(sets, threshold)


def test_near_duplicate_cluster_needs_few_verifications_per_member():
    index = build_prefix_index(
        [{*range(100), -i} for i in range(1, 501)], Fraction(4, 5)
    )
    set_ids = np.arange(500)
    with patch.object(index, "_overlaps", wraps=index._overlaps) as overlaps_spy:
        assert not index.merge_labels(set_ids, set_ids).any()
    assert sum(len(call.args[1]) for call in overlaps_spy.call_args_list) <= 4 * 500


@pytest.mark.parametrize(
    "width, threshold, block_bytes",
    [(4, 0.85, 1 << 20), (4, 0.85, 20_000), (5, 0.8, 6_000)],
)
def test_clusters_match_brute_force_across_block_sizes(
    spark, width, threshold, block_bytes
):
    records = make_near_duplicates(block_bytes)
    clusters_df = cluster_near_duplicates(
        documents(spark, records), width, threshold, block_bytes
    )
    assert Counter(rows(clusters_df)) == brute_force_clusters(records, width, threshold)


def test_clusters_match_brute_force_with_two_pass_shingle_counting(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MOST_BUCKETS_IN_ONE_WAVE", 1)
    assert Counter(
        rows(cluster_near_duplicates(documents(spark, make_near_duplicates(3))))
    ) == brute_force_clusters(make_near_duplicates(3), 5, 0.8)


def test_similar_document_counts_match_brute_force(spark):
    records = [
        *make_near_duplicates(2),
        (None, None),
        (-1, ""),
        (-2, "a b"),
        (-2, "A b"),
    ]
    sets = build_shingle_sets(records, 5)
    expected_counts = [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in sets) - 1
            if left
            else 0
        )
        for left in sets
    ]
    actual = rows(
        count_similar_documents(documents(spark, records), block_bytes=30_000)
    )
    assert Counter(actual) == Counter(
        zip([doc_id for doc_id, _ in records], expected_counts)
    )


def test_star_shaped_cluster_needs_few_block_pairs(spark):
    original, records = make_text(120, 7).split(), []
    for doc_id in range(600):
        edit_positions = (
            random.Random(doc_id).sample(range(5, 115, 5), 2 if doc_id % 10 else 4)
            if doc_id
            else []
        )
        records.append(
            (
                doc_id,
                " ".join(
                    f"x{doc_id}" if i in edit_positions else word
                    for i, word in enumerate(original)
                ),
            )
        )
    with patch.object(
        jaccard_join, "_map_block_pairs", wraps=jaccard_join._map_block_pairs
    ) as block_pairs_spy:
        actual = rows(
            cluster_near_duplicates(documents(spark, records), block_bytes=60_000)
        )
    assert Counter(actual) == brute_force_clusters(records, 5, 0.8)
    num_blocks = block_pairs_spy.call_args.args[1].count()
    assert (
        num_blocks > 25
        and sum(call.args[0].count() for call in block_pairs_spy.call_args_list)
        < 3 * num_blocks
    )


def test_clusters_match_brute_force_on_edge_case_rows(spark):
    long_text = make_edge_case_rows()[-2][1]
    words = [f"w{i}" for i in range(23)]
    short_texts = ["a b", "A\tB\n", "b a", "a b c", "É", "é"]
    boundary_texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts = [
        *short_texts,
        *boundary_texts,
        long_text[5_000:],
        long_text[:1_000_000],
        *make_edge_case_texts(200),
    ]
    records = [*make_edge_case_rows(), *enumerate(texts, start=10)]
    actual = rows(
        cluster_near_duplicates(
            with_conflicting_columns(documents(spark, records)), 4, 0.85
        )
    )
    assert Counter(actual) == brute_force_clusters(records, 4, 0.85)
    assert {(17, 17, 16), (18, 16, 18)} <= set(actual)


def test_first_hash_collision_does_not_merge_distinct_sets(spark):
    set_hashes = shingles._set_hashes
    records = make_near_duplicates(1)[:60]
    with patch.object(
        shingles,
        "_set_hashes",
        lambda *args: (set_hashes(*args)[0] % 16, set_hashes(*args)[1]),
    ):
        assert Counter(
            rows(cluster_near_duplicates(documents(spark, records)))
        ) == brute_force_clusters(records, 5, 0.8)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = make_text(200, 8)
    records = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (2, "apart"),
        (7, None),
        (8, ""),
    ]
    df = with_conflicting_columns(documents(spark, records))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert (
        set(rows(deduplicated_df, "doc_id", "text")) == {records[1], *records[4:]}
        and deduplicated_df.count() == 4
    )


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_empty_table_or_null_text_has_no_near_duplicates(spark, given):
    assert rows(cluster_near_duplicates(documents(spark, given))) == [
        (doc_id, 0, doc_id) for doc_id, _ in given
    ]


def test_graph_contraction_finds_path_and_star_components(spark):
    edges = [
        *((node, node + 1) for node in range(120)),
        *((500, node) for node in range(501, 600)),
        (900, 900),
    ]
    roots = dict(
        find_component_roots(
            local_frame(spark, edges, "left bigint, right bigint"), task_links=60
        ).collect()
    )
    path_roots, star_roots = (
        {roots.get(node, node) for node in nodes}
        for nodes in (range(121), range(500, 600))
    )
    assert (
        len(path_roots) == len(star_roots) == 1
        and path_roots != star_roots
        and len(roots) == 219
    )
