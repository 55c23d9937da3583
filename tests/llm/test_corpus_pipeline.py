import pandas as pd
import pytest

import corpus_pipeline
from flowguard.llm.execution import stored
from flowguard.runtime import local_frame
from tests.llm.support import with_conflicting_columns
from tests.support import rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def clean_texts(small):
    labeled_docs = pd.read_parquet(f"{small}/documents.parquet").merge(
        pd.read_parquet(f"{small}/labels.parquet")
    )
    return (
        labeled_docs.query("quality == 1 and toxic == 0 and 2000 < n_chars < 4000")
        .sort_values("doc_id")
        .text.tolist()
    )


def test_each_stage_drops_only_expected_documents(spark, small, clean_texts):
    first, second, third = clean_texts[:3]
    # Synthetic bad records: no letters, all caps, a whitespace variant, a duplicate row and a near-duplicate.
    input_rows = [
        (1, first),
        (2, second),
        (None, third),
        (3, None),
        (4, ""),
        (5, "12 34"),
        (9, f"{second} The end."),
    ]
    input_rows += [
        (6, first.upper().replace(" ", "!! ")),
        (7, first.replace(" ", "\t", 3)),
        (1, first),
    ]
    docs = with_conflicting_columns(
        local_frame(spark, [(*row, None, None, None) for row in input_rows], SCHEMA)
    )
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = stored(stage(spark, docs, small))
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert ids_by_stage == [
        [None, 1, 1, 2, 6, 7, 9],
        [None, 1, 1, 2, 7, 9],
        [None, 1, 2, 9],
        [None, 1, 2],
        [None, 1, 2],
    ]


def test_each_stage_handles_empty_input_and_very_long_text(spark, tiny, clean_texts):
    empty_df = local_frame(spark, [], SCHEMA)
    long_text_df = local_frame(
        spark, [(1, "\n".join(clean_texts * 12), "en", "source", 0)], SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, tiny).collect() == []
        assert set(rows(stage(spark, long_text_df, tiny), "doc_id")) <= {(1,)}


def test_end_to_end_run_packs_clean_documents_and_drops_low_quality(spark, small):
    packed_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, small), "doc_id")
    }
    labels = pd.read_parquet(f"{small}/labels.parquet")
    is_packed = labels.doc_id.isin(packed_ids)
    assert (
        is_packed[labels.quality == 0].mean() < 0.03
        and is_packed[(labels.quality == 1) & (labels.toxic == 0)].mean() > 0.85
    )
    texts = pd.read_parquet(f"{small}/documents.parquet").set_index("doc_id").text
    assert texts[sorted(packed_ids)].is_unique
