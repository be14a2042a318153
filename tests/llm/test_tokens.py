"""Test BPE encoding, decoding and token counts against the reference tokenizer libraries."""

import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlog.llm import bpe, queries
from playlog.llm.packing import DocumentEncoder
from playlog.llm.token_counts import TokenCounter, count_tokens
from playlog.llm.vocabulary import WordCache, resolve_tokenizer_path
from tests.llm.samples import (
    TEXT_STRATEGY,
    MANY_EXAMPLES,
    EDGE_CASE_TEXTS,
    read_input_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

WORD = "word_bpe_49k.json"
BYTE = "byte_bpe_50k.json"
PIECE = "piece_bpe_32k.model"


@pytest.fixture(scope="module", params=[WORD, BYTE])
def codec(request):
    definition = resolve_tokenizer_path(request.param).read_text()
    return (
        bpe.Encoder(definition),
        bpe.Decoder(definition),
        Tokenizer.from_str(definition),
    )


@pytest.fixture(scope="module")
def counter():
    model = resolve_tokenizer_path(PIECE).read_bytes()
    return TokenCounter(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def document_encoder():
    return DocumentEncoder(resolve_tokenizer_path(BYTE).read_text(), end_id=1)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_input_rows("documents", "sf0.001")
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts), texts


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@MANY_EXAMPLES
@given(TEXT_STRATEGY)
def test_encode_and_decode_match_reference(codec, text):
    encoder, decoder, reference = codec
    ids = reference.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text) == pack_token_ids(ids)
    for subset in (ids, ids[1::2]):
        assert decoder.decode(pack_token_ids(subset)) == reference.decode(
            subset, skip_special_tokens=False
        )


@MANY_EXAMPLES
@given(TEXT_STRATEGY)
def test_token_count_matches_reference(counter, text):
    token_counter, reference = counter
    assert token_counter.count(text) == len(reference.encode(text))


@MANY_EXAMPLES
@given(TEXT_STRATEGY)
def test_document_encoder_matches_reference(document_encoder, text):
    assert document_encoder.encode(text) == document_encoder.encode_by_library(text)


def test_latin_character_splitting_matches_reference(document_encoder):
    text = " ".join(
        f"a{c}b 1{c}2 .{c}. {c} {c}{c}\n{c}" for c in map(chr, range(0x260))
    )
    assert document_encoder.encode(text) == document_encoder.encode_by_library(text)


@MANY_EXAMPLES
@given(st.lists(st.text("abeinrstTHÉßÿµº .,!_'\n\u0301\xa0", max_size=40), min_size=1))
def test_sliced_batch_encoding_matches_reference(codec, texts):
    encoded = codec[0].encode_all(pa.array(["before", *texts, "after"])[1:-1])
    assert encoded.to_pylist() == list(map(codec[0].encode_by_library, texts))


def test_round_trip_query_digests_match_reference(spark, corpus):
    corpus_dir, texts = corpus
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(WORD)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(x).hexdigest() for x in outputs])
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_dir)) == expected


def test_token_counts_query_matches_reference(spark, corpus, counter):
    corpus_dir, texts = corpus
    counts = [(len((t or "").encode()), len(counter[1].encode(t or ""))) for t in texts]
    expected = [
        (n, n_bytes, n_tokens, n_tokens > 4096)
        for n, (n_bytes, n_tokens) in enumerate(counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, corpus_dir)) == expected


def test_byte_level_round_trip_is_lossless(odd_documents):
    decoded_df = bpe.decode(
        bpe.encode(odd_documents, resolve_tokenizer_path(BYTE)),
        resolve_tokenizer_path(BYTE),
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (n, t or "") for n, t in enumerate(EDGE_CASE_TEXTS)
    ]


def test_null_and_unknown_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        [(None,), (pack_token_ids([64, 99_999, 65]),)], "ids binary"
    )
    assert collect_sorted_rows(
        bpe.decode(df, resolve_tokenizer_path(BYTE)), "decoded"
    ) == [("",), ("ab",)]


def test_encoder_ignores_truncation_and_padding_config():
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(WORD)))
    expected = pack_token_ids(reference.encode("one two three four").ids)
    reference.enable_truncation(2)
    reference.enable_padding(length=9)
    assert bpe.Encoder(reference.to_str()).encode("one two three four") == expected


def test_encoder_rejects_unsupported_normalizer():
    definition = json.loads(resolve_tokenizer_path(BYTE).read_text())
    definition["normalizer"] = {
        "type": "Strip",
        "strip_left": True,
        "strip_right": True,
    }
    with pytest.raises(ValueError, match="not supported"):
        bpe.Encoder(json.dumps(definition))


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache = WordCache(len, capacity=10)
    assert [cache["x" * length] for length in range(100)] == list(range(100))
    assert len(cache) <= 10 and "x" in cache


def test_count_tokens_evaluates_udf_once_without_shuffle(documents):
    counts_df = count_tokens(documents("a"), resolve_tokenizer_path(PIECE)).filter(
        col("n_tokens") > 0
    )
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
