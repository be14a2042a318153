"""End-to-end pipeline tests on a corpus with injected synthetic documents."""

import random
import string
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from playlog.execution import materialize
from playlog.llm import kernels
from playlog.llm.corpus import read_table
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    read_input_rows,
    write_corpus,
)
from tests.support import data_folder, collect_sorted_rows

NULL, DIGITS, NOISE, SPAM, ORIGINAL, NEAR_COPY, BORROWER = range(5000, 5007)


def test_each_stage_filters_its_target_cases_and_keeps_clean_documents(spark, tmp_path):
    docs = read_input_rows("documents")
    labels = read_input_rows("labels")
    clean_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    english_texts = [
        row["text"]
        for row in docs
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    ]
    sentences = sorted(set(" ".join(english_texts).replace("\n", " ").split(". ")))
    rng = random.Random(0)
    long_text, short_text = (
        ". ".join(rng.sample(sentences, size)) + "." for size in (900, 12)
    )
    injected_texts = {
        NULL: None,
        DIGITS: "12345 67890",
        NOISE: "".join(rng.choices(string.ascii_lowercase + "   ", k=900)),
        SPAM: "The The The The The The of of of of of of of " * 40,
        ORIGINAL: long_text,
        NEAR_COPY: long_text + " The end.",
        BORROWER: f"{short_text}\n{long_text}",
    }
    rows = docs + [
        {"doc_id": doc_id, "text": text, "lang": None}
        for doc_id, text in injected_texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, rows, labels)

    input_df = read_table(spark, corpus_dir, "documents")
    current_df = input_df = input_df.withColumns(
        dict.fromkeys(["score", "n_lines"], lit("mine"))
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize(stage(spark, current_df, corpus_dir))
        assert current_df.dtypes == input_df.dtypes
        stage_outputs.append(dict(collect_sorted_rows(current_df, "doc_id", "text")))
    after_language, after_quality, after_line_dedup, after_near_dedup = stage_outputs

    assert set(injected_texts) - set(after_language) == {NULL, DIGITS, NOISE}
    assert (
        SPAM not in after_quality
        and len(clean_ids - set(after_quality)) <= len(clean_ids) // 100
    )
    assert (
        set(after_line_dedup) == set(after_quality)
        and after_line_dedup[BORROWER] == short_text
    )
    assert set(injected_texts) & set(after_near_dedup) == {ORIGINAL, BORROWER}
    assert current_df.filter(col("n_chars") != length("text")).isEmpty()

    pieces = corpus_pipeline.run(spark, corpus_dir)
    assert {doc_id for (doc_id,) in collect_sorted_rows(pieces, "doc_id")} == set(
        after_near_dedup
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_unfiltered_edge_case_rows(documents, name):
    clean_rows = read_input_rows("documents", "sf0.001")[:20]
    edge_case_rows = [
        {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = documents(
        *clean_rows, *clean_rows, *edge_case_rows, dict.fromkeys(DOCUMENT_SCHEMA.names)
    )
    docs = docs.withColumns(
        dict.fromkeys(["score", "key", "ids", "offset"], lit("mine"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        docs.sparkSession, docs, data_folder("sf0.001")
    )
    input_counts, output_counts = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in (docs, result_df)
    )

    if name == "packing":
        assert set(output_counts) == set(input_counts)
        return
    assert (
        result_df.dtypes == docs.dtypes
        and output_counts
        and output_counts <= input_counts
    )
    if name == "language_id":
        assert (
            not {None, -1, -2, -3, -4} & set(output_counts)
            and output_counts[clean_rows[0]["doc_id"]] == 2
        )
    elif name == "line_dedup":
        assert output_counts == input_counts
    elif name == "simhash_near_dedup":
        assert set(output_counts.values()) == {1} and {None, -1, -2, -3, -4} & set(
            output_counts
        ) == {-4}


def test_task_retries_after_partial_failure_do_not_change_output(
    spark, tmp_path, monkeypatch
):
    def slice_and_fail_first_attempt(values):
        task_context = TaskContext.get()
        midpoint = (len(values) + 1) // 2
        yield values[:midpoint]
        if task_context.attemptNumber() == 0:
            (tmp_path / f"stage-{task_context.stageId()}").touch()
            raise OSError("a failure made up for the test")
        if midpoint < len(values):
            yield values[midpoint:]

    baseline = collect_sorted_rows(corpus_pipeline.run(spark, data_folder("sf0.001")))
    monkeypatch.setattr(kernels, "_slices", slice_and_fail_first_attempt)
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_folder("sf0.001")))
        == baseline
    )
    assert baseline and len(list(tmp_path.iterdir())) >= len(corpus_pipeline.STAGES)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
