"""Tests shared across operators: parity with reference SQL, empty tables and extra columns."""

import math

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from playlog.llm import bpe, language, licences, packing, quality, queries, simhash
from playlog.llm.fingerprints import MinHash
from playlog.llm.line_dedup import dedup_lines
from playlog.llm.token_counts import count_tokens
from playlog.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    read_input_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

QUERIES = [
    queries.bpe_round_trip,
    queries.token_counts,
    queries.licence_scan,
    queries.deduplicated_lines,
    queries.languages,
    queries.near_duplicates,
    queries.quality_scores,
    queries.packed_pieces,
    queries.nearest_vectors,
]
CONFLICTING_COLUMNS = """
    ids decoded n_tokens fingerprint component_id version _version lang_pred score margin row rank
    draw quality digest lines licence key keys drop split kept n_lines tokens queue offset a.b
""".split()


def encode_and_decode(docs):
    tokenizer = resolve_tokenizer_path(queries.ENCODING_TOKENIZER)
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer)


def train_quality_model(docs):
    return quality.train(docs, docs.select("doc_id", lit(1).alias("quality"), "text"))


def with_raw_text(df):
    binary_columns = {
        name: col(name).cast("binary") for name in df.columns if name == "text"
    }
    return df.withColumns(binary_columns).toArrow()


OPERATORS = {
    "bpe": encode_and_decode,
    "counts": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    ),
    "minhash": MinHash().fingerprint,
    "licences": licences.scan,
    "lines": dedup_lines,
    "language": lambda docs: language.train(docs).identify(docs),
    "language_filter": lambda docs: language.train(docs).keep(docs),
    "simhash": simhash.near_duplicate_groups,
    "simhash_filter": simhash.drop_near_duplicates,
    "quality": lambda docs: train_quality_model(docs).score(docs),
    "quality_filter": lambda docs: train_quality_model(docs).keep(docs),
    "packing": lambda docs: packing.pack(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 1
    ),
}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["lines", "vectors"],
)
def test_query_matches_reference_sql(spark, tmp_path, query, sql):
    docs = read_input_rows("documents")
    docs += [{"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)]
    vectors = read_input_rows("embeddings")
    embedding = vectors[0]["embedding"]
    edge_cases = [
        None,
        embedding,
        embedding,
        [0.0] * len(embedding),
        [math.nan, *embedding[1:]],
        [None, *embedding[1:]],
    ]
    vectors += [
        {"vec_id": -50 * n, "embedding": vector}
        for n, vector in enumerate(edge_cases, 1)
    ]
    corpus_dir = write_corpus(tmp_path, docs, embeddings=vectors)
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        assert_same_rows(query(spark, corpus_dir), pa.table(connection.sql(sql)))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_corpus(tmp_path))) == []


def test_minhash_returns_no_rows_for_empty_input(documents):
    assert collect_sorted_rows(MinHash().fingerprint(documents())) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results_with_nulls_and_duplicates(documents, name):
    duplicate_row = {"doc_id": 7, "text": generate_text(1, 30)}
    null_row = dict.fromkeys(SCHEMAS["documents"].names)
    base_df = documents(
        generate_text(1, 30),
        generate_text(2, 30),
        duplicate_row,
        duplicate_row,
        null_row,
    )
    # Deliberately corrupt a synthetic text by appending invalid UTF-8 bytes.
    corrupted_text = concat("text", lit(b"\xff\xc3").cast("string"))
    base_df = base_df.union(
        documents({"doc_id": 9, "text": "broken"}).withColumn("text", corrupted_text)
    )
    extra_columns_df = base_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    expected, result = (
        with_raw_text(OPERATORS[name](docs)) for docs in (base_df, extra_columns_df)
    )
    assert_same_rows(result.select(expected.column_names), expected)
    if "text" in expected.column_names:
        passthrough_columns = [
            column
            for column in CONFLICTING_COLUMNS
            if column not in expected.column_names
        ]
        assert set(collect_sorted_rows(result, *passthrough_columns)) == {
            ("mine",) * len(passthrough_columns)
        }
