import hashlib
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flowguard.llm import exact_dedup
from flowguard.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_representative_indices,
)
from flowguard.runtime import local_frame
from tests.llm.support import (
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_exact_dedup(input_rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        input_rows, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


@given(st.lists(st.text("ab", max_size=4)), st.integers(1, 5))
def test_find_representative_indices_handles_hash_collisions(texts, num_hashes):
    indices = find_representative_indices(
        pa.array(texts, pa.string()),
        np.array([len(text) % num_hashes - 1 for text in texts], int),
    )
    assert [texts[index] for index in indices] == texts and len(set(indices)) == len(
        set(texts)
    )


def test_duplicate_groups_match_brute_force_on_edge_cases(spark):
    whitespace_variants = [
        "a b",
        "a\tb",
        "a \r\n b",
        "a\x0b\x0cb",
        " a b",
        "a b ",
        "a b  ",
        "a\xa0b",
        "A b",
        " ",
    ]
    long_text = make_edge_case_rows()[-2][1]
    input_rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *whitespace_variants,
                long_text,
                f"{long_text}!",
                *make_edge_case_texts(1_000),
            ],
            start=10,
        ),
    ]
    assert Counter(
        rows(
            find_exact_duplicates(
                with_conflicting_columns(documents(spark, input_rows))
            )
        )
    ) == brute_force_exact_dedup(input_rows)


def test_repartitions_oversized_buckets_and_skewed_group(spark):
    input_rows = [
        (doc_id, make_text(150, 0) if doc_id % 3 == 0 else make_text(12, doc_id % 101))
        for doc_id in range(600)
    ]
    with patch.object(
        exact_dedup, "_resolve", wraps=exact_dedup._resolve
    ) as resolve_spy:
        actual = rows(
            find_exact_duplicates(
                documents(spark, input_rows, partitions=24), bucket_bytes=6_000
            )
        )
    assert resolve_spy.call_count > 1
    assert Counter(actual) == brute_force_exact_dedup(input_rows)


def test_keeps_one_unmodified_row_per_group(spark):
    input_rows = [
        *[(3, "x  y", "b"), (3, "x  y", "a"), (4, "x y", "a"), (None, "x y", "a")],
        *[
            (3, "other", None),
            (None, "no id", "c"),
            (None, "no id", "c"),
            (7, None, "d"),
            (8, "", "e"),
        ],
    ]
    df = with_conflicting_columns(
        local_frame(spark, input_rows, "doc_id bigint, text string, source string")
    )
    deduplicated = drop_exact_duplicates(df)
    assert deduplicated.columns == df.columns
    expected = [
        (None, "no id", "c"),
        (3, "other", None),
        (3, "x  y", "a"),
        (7, None, "d"),
    ]
    assert rows(deduplicated, "doc_id", "text", "source") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
