"""Test the queries and the corpus pipeline on sample tables, edge-case rows and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import avg, expr, length, lit

import corpus_pipeline
from curbledger.llm import queries
from curbledger.llm.corpus import read_corpus_table
from curbledger.session import run_concurrently
from curbledger.storage.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

EXPECTED_COLUMNS = {
    queries.line_dedup: "doc_id n_lines n_removed n_runs kept_sha256",
    queries.embedding_neighbours: "query_id rank vec_id score",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.substring_dedup: "doc_id n_words n_removed kept_sha256 longest_copy",
    queries.language_predictions: "doc_id held_out lang_pred score",
    queries.source_mix: "doc_id size source_size target taken",
    queries.token_matrices: "doc_id start length ids_crc32 doc_tokens shard matrix sequence offset",
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality"
    ),
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.simhash_groups: "doc_id fingerprint component_id",
    corpus_pipeline.run: "doc_id start length ids_crc32 doc_tokens sequence_id offset ids",
}


def test_empty_input_returns_empty_results_with_expected_columns(
    spark, sample_city, folder
):
    for name in ("documents", "labels", "embeddings"):
        df = read_corpus_table(spark, sample_city, name)
        df.limit(0).write.parquet(f"{folder}/{name}.parquet")
    jobs = [
        lambda query=query: query(spark, str(folder)).toArrow()
        for query in EXPECTED_COLUMNS
    ]
    for result, columns in zip(
        run_concurrently(spark, *jobs), EXPECTED_COLUMNS.values()
    ):
        assert (result.num_rows, result.column_names) == (0, columns.split())


@pytest.mark.parametrize("name", ["line_dedup", "substring_dedup"])
def test_exact_queries_match_reference_sql(spark, sample_city, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_city).toArrow(), name, sample_city
    )


def test_classifiers_are_accurate_on_unseen_labels(spark, larger_city):
    ground_truth_df = read_corpus_table(spark, larger_city, "documents").join(
        read_corpus_table(spark, larger_city, "labels").toDF("doc_id", "good", "toxic"),
        "doc_id",
    )

    def compute_accuracy(query, filter_expr: str, is_correct_expr: str):
        eval_df = (
            query(spark, larger_city)
            .join(ground_truth_df, "doc_id")
            .filter(filter_expr)
        )
        return eval_df.agg(avg(expr(is_correct_expr).cast("int"))).first()[0]

    toxicity_accuracy, language_accuracy, quality_accuracy = run_concurrently(
        spark,
        lambda: compute_accuracy(
            queries.toxicity_scores, "held_out", "predicted = toxic"
        ),
        lambda: compute_accuracy(
            queries.language_predictions, "held_out", "lang_pred = lang"
        ),
        lambda: compute_accuracy(
            queries.quality_verdicts, "NOT base_failed", "int(kept) = good"
        ),
    )
    assert (
        toxicity_accuracy >= 0.95
        and language_accuracy >= 0.97
        and quality_accuracy >= 0.98
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    footer = "\nA footer that is repeated under ever so many of these texts."
    clean_rows = [
        (n, generate_text(n, 60) + footer, None, "ab"[n % 2]) for n in range(100)
    ]
    # The made-up word "gruxel" is a placeholder for a toxic term.
    toxic_rows = [
        (n, f"{generate_text(n, 9)} gruxel {generate_text(n + 99, 30)}", None, "a")
        for n in range(100, 140)
    ]
    duplicate_rows = [
        (200, clean_rows[1][1], None, "a"),
        (201, generate_text(2, 60).upper(), None, "b"),
    ]
    label_rows = [(n, int(n >= 100)) for n in range(140)]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    docs_df = documents(
        spark, clean_rows + toxic_rows + duplicate_rows + make_edge_case_rows()
    )
    docs_df = docs_df.withColumn("n_chars", length("text"))
    docs_df = docs_df.withColumns(
        dict.fromkeys(["toxicity", "n_removed"], lit("extra"))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(folder)))
        stage_outputs.append(docs_df.collect())
    non_toxic_ids, trimmed_ids, deduped_ids, mixed_ids = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs[:4]
    )
    assert non_toxic_ids == Counter(
        row[0] for row in clean_rows + duplicate_rows + make_edge_case_rows()
    )
    assert non_toxic_ids - trimmed_ids == {200: 1}
    assert [row.doc_id for row in stage_outputs[1] if footer in (row.text or "")] == [0]
    assert trimmed_ids - deduped_ids == {201: 1, 9001: 1, 9002: 1, None: 1, 9020: 1}
    assert set(mixed_ids) < set(deduped_ids) and {
        mixed_ids[n] for n in range(0, 100, 2)
    } == {3}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert_extra_columns_preserved(stage_outputs[3])
    assert (
        Counter(row.doc_id for row in stage_outputs[4] if row.start == 0) == mixed_ids
    )
