"""Language identification tests using synthetic languages built from a few syllables each."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flowguard.llm.language_id import LanguageModel
from flowguard.llm.suffix_automaton import PADDING, CrossParser
from flowguard.runtime import local_frame
from tests.llm.support import documents, make_text, with_conflicting_columns
from tests.support import rows

SYLLABLES = {
    "aa": ("ta", "ri", "no", "ka", "mu", "se"),
    "bb": ("at", "ir", "on", "ak", "um", "es"),
    "cc": ("жи", "на", "ко", "ль", "ст", "ра"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"aa": 300, "bb": 12, "cc": 40}
    records = [
        (lang, make_text(150, seed, SYLLABLES[lang]))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    invalid_records = [(None, "no language"), ("dd", None), ("dd", "12 34")]
    return local_frame(
        spark,
        [*records, *records[:1] * 200, *invalid_records],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, chars_per_language=40_000)


@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=30))
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    expected, start = 0, 0
    while start < len(text):
        match_end = max(
            end for end in range(start, len(text) + 1) if text[start:end] in reference
        )
        expected, start = expected + 1, max(match_end, start + 1)
    padded_bytes = np.array([*text.encode(), PADDING, PADDING], np.uint8)[:, None]
    assert CrossParser(reference.encode()).count_phrases(padded_bytes).tolist() == [
        expected
    ]


def test_references_are_bounded_and_independent_of_partitioning(model, labelled):
    assert list(model.references) == list(SYLLABLES)
    assert 30_000 < len(model.references["aa"]) < 40_500
    assert (
        LanguageModel.fit(labelled.repartition(5), chars_per_language=40_000) == model
    )


def test_identifies_unseen_short_texts_despite_imbalanced_references(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    texts = [
        make_text(8, 1_000 + seed, SYLLABLES[lang]).upper().replace(" ", "!! ")
        for seed, lang in enumerate(labels)
    ]
    predictions = rows(
        model.identify(documents(spark, enumerate(texts))), "doc_id", "lang_pred"
    )
    assert np.mean([labels[doc_id] == lang for doc_id, lang in predictions]) > 0.98


def test_long_text_is_classified_by_dominant_language(spark, model):
    text = f"{make_text(100_000, 1, SYLLABLES['aa'])} {make_text(300_000, 2, SYLLABLES['bb'])}"
    assert rows(
        model.identify(documents(spark, [(1, text)])), "lang_pred", "score"
    ) == [("bb", 1.0)]


def test_quotation_in_another_script_does_not_change_prediction(spark, model):
    mixed_model = LanguageModel(
        {
            "aa": model.references["aa"],
            "cc": model.references["cc"] + model.references["aa"][:900],
        }
    )
    text = f"{make_text(400, 1_001, SYLLABLES['aa'])} {make_text(80, 1_002, SYLLABLES['cc'])}"
    assert rows(mixed_model.identify(documents(spark, [(1, text)])), "lang_pred") == [
        ("aa",)
    ]


def test_identify_handles_edge_case_rows_and_select_preserves_columns(spark, model):
    valid_text = make_text(50, 999, SYLLABLES["cc"])
    records = [
        (1, None),
        (2, ""),
        (3, "12 -- 3.4 €"),
        (4, "漢字" * 500),
        (None, valid_text),
        (5, valid_text),
        (5, valid_text),
    ]
    df = with_conflicting_columns(documents(spark, records))
    predictions = rows(model.identify(df), "doc_id", "lang_pred", "score")
    assert (
        predictions[1:4] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
        and predictions[4][2] < 0.01
    )
    selected_df = model.select(df)
    assert selected_df.columns == df.columns
    assert rows(selected_df, "doc_id", "score") == [
        (None, "extra"),
        (5, "extra"),
        (5, "extra"),
    ]
    assert model.select(df, languages=["aa"]).collect() == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel({"zz": b" same words ", "yy": b" same words "})
    assert rows(
        tied_model.identify(documents(spark, [(1, "same")])), "lang_pred", "score"
    ) == [("yy", 0.5)]


def test_predicts_undetermined_without_training_data(spark, labelled):
    empty_model = LanguageModel.fit(labelled.limit(0))
    assert rows(
        empty_model.identify(documents(spark, [(1, "text")])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert empty_model.select(documents(spark, [])).collect() == []


def test_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert LanguageModel.load(spark, str(tmp_path / "model")) == model
