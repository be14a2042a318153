"""Pack documents into training sequences that each follow a target mixture of sources.

Documents are queued by source in hash order, and deficit round-robin allocates their tokens to
context windows. Each queue is partitioned into segments of roughly equal size, regardless of the
size of its source. A task needs only one segment and its position in the queue to place every
token, so texts are tokenized once and their token ids are shuffled once.
"""

import math
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from playlog.execution import materialize, materialize_with_metrics
from playlog.llm.kernels import make_arrow_udf, text_or_empty
from playlog.llm.round_robin import DeficitRoundRobin
from playlog.llm.vocabulary import WordwiseEncoder, byte_level_bytes
from playlog.operators.joins import join_skewed

CONTEXT_LENGTH = 2048
MIN_TURN_TOKENS = 16
SEGMENT_TOKENS = 2**19

CHUNK_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_SEGMENTS_PER_BLOCK = 4096
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_END_OF_LATIN = "ɐ"
_LONG_WORD_LENGTH = 200
_MAX_CACHED_WORDS = 1_200_000


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    mixture: Mapping[str, float] | None = None,
    window: int = CONTEXT_LENGTH,
    segment_tokens: int = SEGMENT_TOKENS,
) -> DataFrame:
    """Split documents into chunks and assign each an offset in a sequence of ``window`` tokens.

    Each document is encoded with the byte-level tokenizer at ``tokenizer_path`` and terminated
    with ``end_id``. A chunk contains the token ``ids`` beginning at ``start`` in its document, as
    little-endian uint32 values, and is placed at ``offset`` in sequence ``sequence_id``. Every
    token is in exactly one chunk, and every sequence but the last is full. The result does not
    depend on the partitioning.

    ``mixture`` maps each ``source`` to a weight. When a source is exhausted, its share is
    redistributed to the others, and sources without a weight are packed last. By default every
    sequence has the source proportions of the whole corpus; sources that would get fewer than
    ``MIN_TURN_TOKENS`` tokens per sequence share one queue.

    Null text is treated as empty and yields only ``end_id``. Null sources use the shared queue.
    Every row is a separate document, including rows with null ids and any number of duplicates.
    Other columns are ignored.
    """
    if window < 1 or min((mixture or {}).values(), default=0) < 0:
        raise ValueError("the window must be positive and no weight negative")
    encoder = DocumentEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    id_dtype = np.dtype(encoder.typecode)
    encode_udf = make_arrow_udf(docs.sparkSession, encoder.encode_documents, "binary")
    encoded, metrics = materialize_with_metrics(
        docs.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            xxhash64("doc_id", text_or_empty()).alias("draw"),
            encode_udf(text_or_empty()).alias("ids"),
        ).withColumn("tokens", (octet_length("ids") / id_dtype.itemsize).cast("long")),
        tokens=coalesce(F.sum("tokens"), lit(0)),
    )

    source_sizes = _select_queue_sources(
        encoded, mixture, metrics["tokens"] * MIN_TURN_TOKENS / window
    )
    queue_sizes = [
        metrics["tokens"] - sum(source_sizes.values()),
        *source_sizes.values(),
    ]
    weights = (
        queue_sizes
        if mixture is None
        else [0, *[mixture[source] for source in source_sizes]]
    )
    scheduler = DeficitRoundRobin(queue_sizes, weights, window)

    segment_counts = lit(
        [max(1, math.ceil(size / segment_tokens)) for size in queue_sizes]
    )
    queued = (
        _salt_duplicates(encoded, segment_tokens)
        .withColumn("queue", _queue_id(list(source_sizes)))
        .withColumn("segment", pmod("draw", segment_counts[col("queue")]))
    )

    def chunk_segment(segment: pa.Table, position_table: pa.Table) -> pa.Table:
        [start] = position_table.to_pylist()
        return _split_segment(
            segment, start["queue"], start["position"], scheduler, id_dtype
        )

    positions = materialize(_segment_positions(queued)).groupBy("queue", "segment")
    return (
        queued.groupBy("queue", "segment")
        .cogroup(positions)
        .applyInArrow(chunk_segment, CHUNK_SCHEMA)
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate chunks from :func:`pack` into ``sequence_id``, ``n_tokens`` and padded ``ids``.

    A sequence is padded to ``window`` unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_chunks, lit(b""), lambda acc, x: concat(acc, x.ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", (4 * padded_length).cast("int"), padding)
    )


def _salt_duplicates(encoded: DataFrame, segment_tokens: int) -> DataFrame:
    """Salt the ``draw`` hash of rows whose duplicates would overflow a segment.

    Duplicates are indistinguishable, so they are counted and then regenerated across several
    tasks, each with a copy number that serves as its salt.
    """
    duplicate_tokens = F.sum("tokens") - F.max("tokens")
    hot_keys = (
        encoded.groupBy("draw")
        .agg((duplicate_tokens > segment_tokens).alias("heavy"))
        .filter("heavy")
    )
    hot_keys, metrics = materialize_with_metrics(hot_keys, rows=count("*"))
    if not metrics["rows"]:
        return encoded

    batch_size = ceil(segment_tokens / col("tokens"))
    batch_start = col("first")
    salted = (
        join_skewed(encoded, hot_keys, ["draw"], "left_semi")
        .groupBy(*encoded.columns)
        .count()
        .withColumn("first", explode(sequence(lit(1), "count", batch_size)))
        .repartition(
            encoded.sparkSession.sparkContext.defaultParallelism, "draw", "first"
        )
        .withColumn(
            "copy",
            explode(
                sequence(batch_start, least(batch_start + batch_size - 1, "count"))
            ),
        )
        .withColumn("draw", xxhash64("draw", "source", "copy"))
    )
    unsalted = join_skewed(encoded, hot_keys, ["draw"], "left_anti")
    return materialize(unsalted.unionByName(salted.select(*encoded.columns)))


def _select_queue_sources(
    encoded: DataFrame, mixture: Mapping[str, float] | None, min_tokens: float
) -> dict[str, int]:
    """Return the token count of each source that gets a dedicated queue.

    The number of rows collected is bounded by ``mixture`` or ``min_tokens``.
    """
    totals = encoded.groupBy("source").agg(F.sum("tokens").alias("tokens")).dropna()
    has_own_queue = (
        col("tokens") >= min_tokens
        if mixture is None
        else col("source").isin(list(mixture))
    )
    return dict(sorted(totals.filter(has_own_queue).collect()))


def _queue_id(sources: list[str]) -> Column:
    """Map ``sources`` to queue ids starting at 1. All other sources share queue 0."""
    source_index = array_position(lit(sources).cast("array<string>"), col("source"))
    return coalesce(source_index, lit(0)).cast("int")


def _segment_positions(queued: DataFrame) -> DataFrame:
    """Compute each segment's start position in its queue.

    The prefix sum is computed in blocks so that no task has to process a whole queue.
    """

    def sum_preceding_tokens(*partition_cols: str, order_by: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        ) - col("tokens")

    segments = (
        queued.groupBy("queue", "segment")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("block", floor(col("segment") / _SEGMENTS_PER_BLOCK))
    )
    blocks = (
        segments.groupBy("queue", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "queue",
            "block",
            sum_preceding_tokens("queue", order_by="block").alias("block_position"),
        )
    )
    position = col("block_position") + sum_preceding_tokens(
        "queue", "block", order_by="segment"
    )
    return segments.join(blocks, ["queue", "block"]).select(
        "queue", "segment", position.alias("position")
    )


def _split_segment(
    segment: pa.Table,
    queue: int,
    position: int,
    scheduler: DeficitRoundRobin,
    id_dtype: np.dtype,
) -> pa.Table:
    """Split a segment into chunks at document and round-robin turn boundaries."""
    segment = segment.sort_by(
        [(name, "ascending") for name in ("draw", "doc_id", "source")]
    )
    ids = np.frombuffer(b"".join(segment["ids"].to_pylist()), id_dtype).astype("<u4")
    doc_lengths = segment["tokens"].to_numpy()
    doc_starts = position + np.cumsum(doc_lengths) - doc_lengths
    turns = scheduler.turns(queue, position, position + len(ids))

    chunk_starts = np.union1d(doc_starts, turns.positions[1:])
    doc_indices = np.searchsorted(doc_starts, chunk_starts, "right") - 1
    turn_indices = np.searchsorted(turns.positions, chunk_starts, "right") - 1
    bounds = np.append(chunk_starts - position, len(ids))
    buffers = [
        None,
        pa.py_buffer((bounds * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.table(
        {
            "doc_id": segment["doc_id"].take(doc_indices),
            "source": segment["source"].take(doc_indices),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": turns.windows[turn_indices],
            "offset": turns.offsets[turn_indices]
            + chunk_starts
            - turns.positions[turn_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_starts), buffers),
        }
    )


class DocumentEncoder(WordwiseEncoder):
    """Encodes documents with a byte-level tokenizer, using 16-bit token ids when they fit.

    Latin-script words are encoded with tiktoken, which produces the same ids four times as fast.
    Other scripts are not, because the two libraries may use different Unicode versions.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        max_id = max(end_id, *tokenizer.get_vocab().values())
        super().__init__(tokenizer, "H" if max_id < 2**16 else "I", _MAX_CACHED_WORDS)
        if (
            tokenizer.normalizer
            or type(tokenizer.pre_tokenizer).__name__ != "ByteLevel"
        ):
            raise ValueError("a plain byte-level BPE tokenizer is needed")
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        ranks = dict(zip(byte_level_bytes(vocabulary), vocabulary.values()))
        self._latin = tiktoken.Encoding(
            "packing",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._end = self.pack([end_id])
        self.check_against_library()

    def encode_documents(self, texts: pa.Array) -> pa.Array:
        """Encode each text and append the end-of-document token id."""
        return pc.binary_join_element_wise(self.encode_all(texts), self._end, b"")

    def encode_word(self, word: str) -> bytes:
        if len(word) < _LONG_WORD_LENGTH and (
            word.isascii() or max(word) < _END_OF_LATIN
        ):
            return self.pack(self._latin.encode_ordinary(word))
        return self.encode_by_library(word)
