"""Shared tokenization utilities: tokenizer file handling and cached word-level encoding."""

import os
import re
import string
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 48

# A tokenizer file is accepted only if our output for this text matches the reference library's.
PROBE_TEXT = (
    " It's  12,345 Grüße —\n\n  x\ty \n ΟΔΟΣ 漢字🙂 é ﬁ <s> <|endoftext|> a_b\r\n   7 "
)

# UTF-8 leading bytes that never start a whitespace character.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0x100)}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; tasks receive its contents by broadcast.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def byte_level_bytes(tokens: Iterable[str]) -> list[bytes]:
    """Decode the tokens of a byte-level vocabulary to raw bytes.

    These vocabularies map visible bytes to themselves, and the rest to code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    return [token.translate(byte_decoder).encode("latin-1") for token in tokens]


class WordCache(dict):
    """A bounded cache that memoizes a per-word function.

    When full, it evicts the newest half, since frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[str], Any], capacity: int = MAX_CACHED_WORDS):
        self.compute, self.capacity = compute, capacity

    def __missing__(self, word: str) -> Any:
        value = self.compute(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= self.capacity:
                for _ in range(self.capacity // 2):
                    self.popitem()
            self[word] = value
        return value


def map_words(
    texts: pa.Array,
    find_word_starts: Callable[[np.ndarray], np.ndarray],
    cache: WordCache,
    value_type: pa.DataType,
) -> pa.ListArray:
    """Look up each word in ``cache`` and return one list of values per text.

    ``find_word_starts`` runs once over the concatenated bytes of all texts, and the words are
    zero-copy views of that buffer. Only distinct words are converted to Python strings.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.append(find_word_starts(data), True)
    # A boundary before a text's last byte could depend on lookahead into the next text.
    is_boundary[text_offsets - text_offsets[0] - 1] = False
    is_boundary[text_offsets - text_offsets[0]] = True
    word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]

    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    words = words.dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    values = pa.array(list(map(cache.__getitem__, distinct_words)), value_type).take(
        words.indices
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), values)


class WordwiseEncoder(ABC):
    """Encodes texts for a ``tokenizer.json`` whose tokens never cross word boundaries.

    Token IDs are returned as the bytes of an array with the given ``typecode``.
    """

    def __init__(
        self, tokenizer: Tokenizer, typecode: str, cache_size: int = MAX_CACHED_WORDS
    ):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.library, self.typecode = tokenizer, typecode
        self._added = {
            t.content: n for n, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = WordCache(self._encode_with_added_tokens, cache_size)

        added_token_bytes = set("".join(self._added).encode())
        if added_token_bytes & set(string.whitespace.encode()):
            raise ValueError("added tokens with white space are not supported")
        self._is_letter, self._is_mark, self._is_opening = (
            np.isin(np.arange(256), list(byte_class))
            for byte_class in (
                string.ascii_letters.encode(),
                set(f"{string.punctuation}\n".encode())
                - {ord("'")}
                - added_token_bytes,
                _PRINTABLE_BYTES - {token.encode()[0] for token in self._added},
            )
        )

    @abstractmethod
    def encode_word(self, word: str) -> bytes:
        """Encode a text segment, usually a single word, that contains no added tokens."""

    def pack(self, ids: Iterable[int]) -> bytes:
        """Serialize token IDs to bytes."""
        return array(self.typecode, ids).tobytes()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each full text. An added token's string maps to its ID."""
        return pc.binary_join(
            map_words(texts, self._word_starts, self._words, pa.binary()), b""
        )

    def encode(self, text: str) -> bytes:
        """Return the token IDs of a single text."""
        return self.encode_all(pa.array([text]))[0].as_py()

    def encode_by_library(self, text: str) -> bytes:
        """Return the reference token IDs from the ``tokenizers`` library."""
        return self.pack(self.library.encode(text, add_special_tokens=False).ids)

    def check_against_library(self) -> None:
        """Raise ``ValueError`` if this encoder and the library disagree on ``PROBE_TEXT``."""
        if self.encode(PROBE_TEXT) != self.encode_by_library(PROBE_TEXT):
            raise ValueError("this kind of tokenizer is not supported")

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Split at a space before a word, at a delimiter after a letter, and after a single LF."""
        is_delimiter = self._is_mark.take(data)
        can_start_word = self._is_opening.take(data)
        starts = np.zeros(len(data), bool)
        starts[:-1] = (data[:-1] == ord(" ")) & can_start_word[1:]
        starts[1:] |= self._is_letter.take(data[:-1]) & is_delimiter[1:]
        starts[2:] |= (
            can_start_word[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
        )
        return starts

    def _encode_with_added_tokens(self, word: str) -> bytes:
        parts = self._added_token.split(word)
        if len(parts) == 1:
            return self.encode_word(word)
        parts[::2] = map(self.encode_word, parts[::2])
        parts[1::2] = [self.pack([self._added[token]]) for token in parts[1::2]]
        return b"".join(parts)
