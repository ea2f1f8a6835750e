"""Test text metrics against brute force and the label model against known accuracies."""

import random
import re
from collections import Counter

import pytest

from curbledger.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    assess_quality,
    estimate_accuracies,
)
from curbledger.llm.text_measures import compute_text_metrics
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    count_row_values,
    words_in,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b ", "ab ", "\n", " \n", "é😀| ", "<#>\t", "\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    rows += [
        *make_edge_case_rows(),
        (200, "v w x y z " * 2 + generate_text(1, 40)),
        (201, "same " * 20_000),
    ]
    quality_df, _ = assess_quality(documents(spark, rows))
    assert count_row_values(quality_df, "doc_id", *BASE_METRIC_COLUMNS) == Counter(
        (n, *compute_base_metrics(t)) for n, t in rows
    )
    assert quality_df.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(6)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    vote_counts = Counter()
    for _ in range(40_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        vote_counts[
            tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)
        ] += 1
    model = estimate_accuracies(vote_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for label in (GOOD, BAD):
        assert [model.accuracy(n, label) for n in range(5)] == pytest.approx(
            accuracies, abs=0.03
        )


def test_rejects_documents_failing_several_rules_but_not_just_one(spark):
    clean_rows = [(n, generate_text(n, 80) + ".") for n in range(200)]
    unpunctuated_rows = [(n, generate_text(n, 80)) for n in range(200, 220)]
    # Synthetic low-quality text with symbols attached to the words.
    low_quality_rows = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(300, 330)
    ]
    quality_df, model = assess_quality(
        documents(spark, clean_rows + unpunctuated_rows + low_quality_rows)
    )
    for row in quality_df.collect():
        assert row.kept == (row.doc_id < 300)
        assert row.doc_id < 200 or BAD in row.votes
        assert row.quality == pytest.approx(model.posterior(tuple(row.votes)))


def test_keeps_all_documents_in_clean_corpus(spark):
    rows = [(n, generate_text(n, 12 + n % 50) + ".") for n in range(2000)]
    quality_df, _ = assess_quality(documents(spark, rows))
    assert quality_df.where("NOT kept").isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_metrics(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
