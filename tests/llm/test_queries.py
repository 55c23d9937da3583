import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from flowguard.llm import queries, queries_sql
from flowguard.llm.quality import QualityModel
from flowguard.runtime import local_frame
from tests.llm.support import reference_token_ids, with_conflicting_columns
from tests.support import assert_same_rows, rows, run_sql

ROW_WISE_QUERIES = (
    queries.packed_pieces,
    queries.page_main_texts,
    queries.document_token_counts,
    queries.document_grades,
    queries.similar_document_components,
    queries.document_languages,
    queries.document_shards,
    queries.token_round_trips,
    queries.exact_duplicate_groups,
)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.similar_document_components]
)
def test_query_matches_reference_sql(spark, small, query):
    assert_same_rows(
        query(spark, small).toArrow(),
        run_sql(small, getattr(queries_sql, query.__name__.upper())),
    )


@pytest.fixture(scope="module", params=["empty", "odd"])
def odd_tables(request, spark, tmp_path_factory):
    """Write empty or edge-case tables (null row, duplicate row, invalid UTF-8); return (directory, rows per table)."""
    invalid_utf8 = b"caf\xe9 au lait"
    table_specs = {
        "documents": (
            "doc_id bigint, text binary, lang string",
            (20, invalid_utf8, "fr"),
        ),
        "pages": ("page_id bigint, url string, html binary", (20, "url", invalid_utf8)),
        "labels": ("doc_id bigint, quality int, toxic int", (20, 1, None)),
        "embeddings": ("vec_id bigint, embedding array<float>", (20, [1.0])),
    }
    data_dir = tmp_path_factory.mktemp("odd")
    row_count = 3 * (request.param == "odd")
    for name, (schema, row) in table_specs.items():
        df = local_frame(spark, [row, row, [None] * len(row)][:row_count], schema)
        df = df.withColumns(
            {
                column: df[column].cast("string")
                for column, dtype in df.dtypes
                if dtype == "binary"
            }
        )
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir), row_count


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_query_preserves_row_count_on_edge_case_tables(spark, odd_tables, query):
    data_dir, row_count = odd_tables
    assert len(query(spark, data_dir).collect()) == row_count


def test_nearest_embeddings_is_empty_on_edge_case_tables(spark, odd_tables):
    assert queries.nearest_embeddings(spark, odd_tables[0]).collect() == []


def test_token_counts_and_round_trips_match_reference_tokenizer(
    spark, small, byte_library
):
    docs = table(small, "documents").sort_values("doc_id")
    expected = list(
        zip(docs.doc_id, docs.text, reference_token_ids(byte_library, docs.text))
    )
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in expected
    ]
    assert rows(queries.document_token_counts(spark, small)) == counts
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in expected
    ]
    assert rows(queries.token_round_trips(spark, small)) == digests


def test_packed_chunk_checksums_match_reference_tokenizer(spark, small, word_library):
    docs = table(small, "documents")
    chunks = queries.packed_pieces(spark, small).toPandas()
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(
            docs.doc_id, reference_token_ids(word_library, docs.text)
        )
    }
    assert chunks.ids_crc32.tolist() == [
        zlib.crc32(ids_by_doc[c.doc_id][c.start :][: c.length])
        for c in chunks.itertuples()
    ]
    assert (
        sum(map(len, ids_by_doc.values()))
        == chunks.length.sum()
        > 0.99 * 2048 * chunks.sequence_id.nunique()
    )


def test_main_texts_match_article_blocks_of_sample_pages(spark, small):
    expected = []
    for page in table(small, "pages").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert rows(queries.page_main_texts(spark, small)) == sorted(expected)


def test_identifies_language_of_held_out_documents(spark, small):
    predictions = (
        queries.document_languages(spark, small)
        .toPandas()
        .merge(table(small, "documents"))
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99 and predictions.score.between(0, 1).all()


def test_predicts_held_out_ratings(spark, medium):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    ratings_df = queries.labels_to_grades(labels_df)
    model = QualityModel.fit(docs_df, ratings_df.where("doc_id % 4 != 0"))
    predictions = model.rate(
        docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), queries.CLEAN
    ).toPandas()
    keep_rate = (predictions.tail_probability >= 0.5).groupby(predictions.grade).mean()
    assert (
        keep_rate[queries.CLEAN] > 0.99
        and keep_rate[queries.JUNK] < 0.03
        and keep_rate[queries.TOXIC] < 0.25
    )


def test_grades_all_documents_and_keeps_clean_ones_with_few_labels(spark, tiny):
    predictions = queries.document_grades(spark, tiny).toPandas()
    assert sorted(predictions.doc_id) == sorted(table(tiny, "documents").doc_id)
    assert (
        predictions.merge(
            table(tiny, "labels").query("quality == 1 and toxic == 0")
        ).keep.mean()
        > 0.97
    )


def test_shard_metadata_matches_documents_and_rows_move_only_to_new_shard(spark, small):
    assignments = (
        queries.document_shards(spark, small)
        .toPandas()
        .merge(table(small, "documents"))
    )
    expected_metadata = [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in assignments.text
    ]
    assert list(zip(assignments["size"], assignments.text_crc32)) == expected_metadata
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )
    assert set(assignments.shard) == set(range(8)) and set(
        assignments.grown_shard[assignments.grown_shard != assignments.shard]
    ) == {8}


def test_nearest_embeddings_meets_recall_target(spark, medium):
    vectors = table(medium, "embeddings").set_index("vec_id").embedding
    matrix = pd.DataFrame(vectors.tolist(), vectors.index, dtype=float)
    retrieved = (
        queries.nearest_embeddings(spark, medium)
        .toPandas()
        .groupby("query_id")
        .vec_id.agg(set)
    )
    assert retrieved.index.tolist() == sorted(vectors.index[vectors.index % 20 == 0])
    exact = [
        set((matrix @ matrix.loc[query_id]).drop(query_id).nlargest(20).index)
        for query_id in retrieved.index
    ]
    assert (
        np.mean(
            [len(actual & expected) / 20 for actual, expected in zip(retrieved, exact)]
        )
        >= 0.93
    )
