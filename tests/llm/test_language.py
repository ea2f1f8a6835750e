"""Tests for the string kernel, training sample and language identification on held-out texts."""

import random

import pyarrow as pa
import pytest

from curbledger.llm.language import (
    MAX_NGRAM_LENGTH,
    Landmarks,
    identify_languages,
    iter_ngram_sets,
    train_language_model,
)
from curbledger.llm.sampling import stratified_sample
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    count_row_values,
)

# Synthetic languages, two of which share half of their syllables.
SYLLABLES = {
    "aa": "ka ri mo tu sen la",
    "bb": "ka ri mo zü sch ei",
    "cc": "ко ми ра ну ст же",
}


def make_multilingual_rows(seeds: range, num_words: int) -> list[tuple]:
    languages = list(SYLLABLES)
    return [
        (
            seed,
            generate_text(seed, num_words, SYLLABLES[languages[seed % 3]]),
            languages[seed % 3],
        )
        for seed in seeds
    ]


def generate_cjk_text(seed: int, length: int) -> str:
    # Synthetic noise in a script that none of the test languages uses.
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x4F00), k=length))
    )


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [*make_edge_case_rows(), (500, None, "aa"), (501, "7", "dd")]
    rows = make_multilingual_rows(range(150), 40) + unusable_rows
    return train_language_model(documents(spark, rows), sample_rows=120, landmarks=30)


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = [
        "Banana",
        "",
        "bandana é",
        "x",
        "\0\0x",
        generate_cjk_text(1, 30_000),
        generate_cjk_text(2, 30_000),
    ]
    expected_sets = [
        {
            padded[start : start + n + 1]
            for n in range(MAX_NGRAM_LENGTH)
            for start in range(len(padded))
        }
        for padded in (f" {text.lower()} " for text in texts)
    ]
    ngram_sets = list(iter_ngram_sets(pa.array(texts)))
    for kernels, a in zip(
        map(Landmarks.of(ngram_sets).kernels, ngram_sets), expected_sets, strict=True
    ):
        assert kernels == pytest.approx(
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in expected_sets], 1e-5
        )


def test_out_of_vocabulary_ngrams_do_not_affect_prediction_or_score(spark, model):
    clean_rows = make_multilingual_rows(range(1000, 1003), 20)
    noisy_rows = [
        (doc_id + 3, f"{text} {generate_cjk_text(doc_id, 50_000)}", lang)
        for doc_id, text, lang in clean_rows
    ]
    result = (
        identify_languages(documents(spark, clean_rows + noisy_rows), model)
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.lang_score for row in result]
    assert scores[3:] == pytest.approx(scores[:3])
    assert all(row.lang_pred == row.lang for row in result)


def test_identifies_short_held_out_texts(spark, model):
    docs_df = documents(spark, make_multilingual_rows(range(1000, 1300), 6))
    result = identify_languages(docs_df, model).collect()
    assert sum(row.lang_pred == row.lang for row in result) >= 0.98 * len(result)
    assert all(0 <= row.lang_score <= 1 for row in result)


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert has_letter or row.lang_score == 0
    assert_extra_columns_preserved(result)


def test_training_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(
            documents(spark, make_multilingual_rows(range(9), 5)), landmarks=2
        )


def test_stratified_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'common') AS label"
    )
    first_sample, second_sample = (
        count_row_values(
            stratified_sample(df.repartition(n), 20, seed=1), "label", "doc_id"
        )
        for n in (1, 5)
    )
    assert first_sample == second_sample
    assert sorted(label for label, _ in first_sample) == ["common"] * 20 + ["rare"] * 7
