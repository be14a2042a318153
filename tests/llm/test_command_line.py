"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from playlog.llm.__main__ import main
from playlog.llm.vocabulary import resolve_tokenizer_path
from tests.llm.samples import write_corpus
from tests.support import collect_sorted_rows


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(tmp_path, ["the cat", None])
    output_dir = str(tmp_path / "counts")
    argv = [
        "token_counts",
        corpus_dir,
        "--output",
        output_dir,
        "--tokenizers",
        str(resolve_tokenizer_path("")),
    ]
    monkeypatch.delenv("TOKENIZER_DIR")
    main(argv, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv, spark)
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [
        (0, 7, 2, False),
        (1, 0, 0, False),
    ]
