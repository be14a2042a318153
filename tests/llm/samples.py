"""Small test corpora. All texts defined here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import data_folder

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
DOCUMENT_SCHEMA = from_arrow_schema(SCHEMAS["documents"])

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n",
    "x",
    "Hello, World!",
    "Hello, World!",
    "  two  spaces \n and   it's 12,345.6\n\n\n end  ",
    "a <|endoftext|>b<|startoftext|>  <|endoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41> </w>",
    "ΟΔΟΣ İstanbul ǅ Straße é ́a ﬁ Å 한국어 漢字 🙂👍🏽 \U0001e4d0\U00031350",
    "nul\0 \x1c \x85 \xa0x   　 ﻿ � ▁ a▁b ▁▁",
    "1234567890 ... !!! 2024-01-01",
    "a" * 30_001,
    "antidisestablishmentarianism" * 2_000,
    " " * 5_000 + "1",
    "A very long document that goes on and on.\n" * 60_000,
]

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "  ", "\n", "\t", "'s", "the", "ING", "é", "1", "<|endoftext|>"]
)
TEXT_STRATEGY = st.lists(
    TEXT_FRAGMENT_STRATEGY | st.text(max_size=4) | st.characters(max_codepoint=0x24F)
).map("".join)

# Hypothesis settings for property tests that do not run a Spark job.
MANY_EXAMPLES = settings(max_examples=400)


def build_document_table(rows):
    defaults = {"lang": "en", "source": "web"}
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    rows = [
        defaults | {"doc_id": doc_id, "n_chars": len(row["text"] or "")} | row
        for doc_id, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(rows, SCHEMAS["documents"])


def write_corpus(corpus_dir, documents=(), labels=(), embeddings=()):
    tables = {
        "documents": build_document_table(documents),
        "labels": pa.Table.from_pylist(list(labels), SCHEMAS["labels"]),
        "embeddings": pa.Table.from_pylist(list(embeddings), SCHEMAS["embeddings"]),
    }
    Path(corpus_dir).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def read_input_rows(name, scale="sf0.01"):
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def generate_text(seed, num_words=200, syllables="ka ti mo ru sen lo va pe"):
    """Generate reproducible sentences of words built from random syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, num_words, 10)
    )
