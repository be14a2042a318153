"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json``.

Both are projections and need no shuffle. Each text's token ids are packed into one binary value
of little-endian unsigned 32-bit integers, which avoids per-element overhead in Spark. Read them
with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import re
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, shiftright
from tokenizers import Tokenizer

from playlog.llm.kernels import make_arrow_udf, text_or_empty, with_struct_fields
from playlog.llm.vocabulary import WordCache, WordwiseEncoder, byte_level_bytes

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def encode(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching the tokenizers library.

    No special tokens are added, and nothing is truncated or padded. A null or empty text has no
    ids. Rows are encoded independently, so duplicates are preserved.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode_udf = make_arrow_udf(docs.sparkSession, encoder.encode_all, "binary")
    return docs.withColumn("ids", encode_udf(text_or_empty(text_col)))


def decode(
    df: DataFrame, tokenizer_path: str | Path, ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into a ``decoded`` column.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    decoder = Decoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    decode_udf = make_arrow_udf(df.sparkSession, decoder.decode_all, "string")
    return df.withColumn("decoded", decode_udf(coalesce(col(ids_col), lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Fuse :func:`encode` and :func:`decode` to use one Python worker per task instead of two."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    kernel = partial(
        _encode_and_decode, Encoder(tokenizer_json), Decoder(tokenizer_json)
    )
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, kernel, "ids binary, decoded string"
    )
    return with_struct_fields(
        docs, round_trip_udf(text_or_empty(text_col)), "ids", "decoded"
    )


def count_token_ids(ids_col: str = "ids") -> Column:
    """Return the number of token ids in a packed binary value."""
    return shiftright(octet_length(ids_col), 2).cast("long")


class Encoder(WordwiseEncoder):
    """Applies BPE merges per word, delegating only normalization and pre-tokenization."""

    def __init__(self, tokenizer_json: str):
        super().__init__(Tokenizer.from_str(tokenizer_json), "I")
        model = json.loads(tokenizer_json)["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix"):
            raise ValueError("a BPE tokenizer without a subword prefix is needed")
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self._normalizer, self._splitter = (
            self.library.normalizer,
            self.library.pre_tokenizer,
        )
        self._pieces = WordCache(self._encode_piece)
        self._spelling = self._latin_spelling()
        self.check_against_library()

    def encode_word(self, word: str) -> bytes:
        if self._spelling and _LATIN_WORD.fullmatch(word):
            return self._pieces[word.translate(self._spelling)]
        return b"".join(map(self._pieces.__getitem__, self._split(word)))

    def _latin_spelling(self) -> dict[int, str] | None:
        """Build a translation table for Latin letters and a leading space to avoid library calls.

        Return None unless a run of these letters pre-tokenizes to a single piece that matches its
        character-by-character translation.
        """
        char_map = {
            ord(letter): "".join(self._split(letter)) for letter in _LATIN_LETTERS
        }
        char_map[ord(" ")] = self._split(" a")[-1].removesuffix("a")
        sample = f" {_LATIN_LETTERS}{_LATIN_LETTERS}"
        return char_map if self._split(sample) == [sample.translate(char_map)] else None

    def _split(self, word: str) -> list[str]:
        if self._normalizer:
            word = self._normalizer.normalize_str(word)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]

    def _encode_piece(self, piece: str) -> bytes:
        symbols = [*piece[:-1], piece[-1:] + self._word_end]
        return self.pack(
            self.merge([n for n in map(self._ids.get, symbols) if n is not None])
        )

    def merge(self, ids: list[int]) -> list[int]:
        """Apply merges in rank order, leftmost first, in O(n log n) time for n symbols.

        The symbols form a doubly linked list with a shared ``None`` sentinel at both ends. A queued
        merge is skipped as stale if either of its symbols has already been merged.
        """
        get_rank, merges = self._ranks.get, self._merges
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapify(heap)
        symbols = [*ids, None]
        prev_links = list(range(-1, len(ids)))
        next_links = list(range(1, len(ids) + 1))
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            left_id, right_id, merged_id = merges[rank]
            if symbols[left] != left_id or symbols[right] != right_id:
                continue
            prev_index = prev_links[left]
            next_index = next_links[right]
            symbols[left], symbols[right] = merged_id, None
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]


class Decoder:
    """Concatenates token bytes (byte-level decoder) or joins tokens with spaces (no decoder)."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        vocab = tokenizer["model"]["vocab"]
        if tokenizer["decoder"] is None:
            self._separator = b" "
            token_bytes = [token.encode() for token in vocab]
        elif tokenizer["decoder"]["type"] == "ByteLevel":
            self._separator = b""
            token_bytes = byte_level_bytes(vocab)
        else:
            raise ValueError(
                f"the decoder {tokenizer['decoder']['type']} is not supported"
            )
        id_to_token = dict(zip(vocab.values(), token_bytes))
        id_to_token |= {
            token["id"]: token["content"].encode()
            for token in tokenizer["added_tokens"]
        }
        self._strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def decode_all(self, encoded: pa.Array) -> pa.Array:
        """Decode a batch of packed token id sequences, replacing invalid UTF-8 with U+FFFD."""
        packed_ids = encoded.to_pylist()
        ids = np.frombuffer(b"".join(packed_ids), "<u4")
        tokens = self._strings.take(np.minimum(ids, len(self._strings) - 1))
        offsets = np.cumsum([0, *map(len, packed_ids)]) // ids.itemsize
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        valid_tokens = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(valid_tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def decode(self, ids: bytes) -> str:
        """Decode a single packed token id sequence."""
        return self.decode_all(pa.array([ids]))[0].as_py()


def _encode_and_decode(encoder: Encoder, decoder: Decoder, texts: pa.Array) -> pa.Array:
    ids = encoder.encode_all(texts)
    return pa.StructArray.from_arrays(
        [ids, decoder.decode_all(ids)], ["ids", "decoded"]
    )
