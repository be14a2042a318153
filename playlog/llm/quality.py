"""Document quality scoring with boosted trees trained only on text statistics."""

import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from playlog.llm import boosting
from playlog.llm.corpus import deterministic_uniform
from playlog.llm.kernels import make_arrow_udf, text_or_empty, to_utf8_bytes

SAMPLE_ROWS = 20_000
THRESHOLD = 0.7

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_`~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASK = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.?"”。')
_MAX_SHORT_WORD_LENGTH = 3
_NUM_WORD_STATISTICS = 11
NUM_STATISTICS = len(_BYTE_CLASSES) + 2 + _NUM_WORD_STATISTICS


@dataclass(frozen=True)
class QualityModel:
    """Tree ensemble over :func:`statistics`. Its size depends only on tree count and depth."""

    forest: boosting.TreeEnsemble

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the full text has quality 1.

        Null text is scored as an empty string, whose features are all zero. This is a projection
        without a shuffle, so identical texts get the same score and duplicate rows are preserved.
        """
        return docs.withColumn("score", self._score(docs.sparkSession, text_col))

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose score is at least ``threshold``."""
        return docs.filter(self._score(docs.sparkSession, "text") >= threshold)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text."""
        return pa.array(self.forest.probabilities(statistics(texts)))

    def _score(self, spark: SparkSession, text_col: str) -> Column:
        return make_arrow_udf(spark, self.predict, "double")(text_or_empty(text_col))


def train(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train on the documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    The model is fitted on a hash-based sample of at most ``sample_rows`` labels. The sample is
    broadcast to avoid shuffling text, and only features are collected from the documents. Other
    label values and null ids are ignored, and duplicate rows in either table count once. With no
    labels, every score is 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .distinct()
    )
    sample_key = deterministic_uniform()
    candidate_labels = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * sample_rows
    )
    sampled_labels = candidate_labels.orderBy(sample_key, "quality").limit(sample_rows)
    features_udf = make_arrow_udf(
        docs.sparkSession, _statistics_as_lists, "array<double>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            sample_key.alias("draw"),
            "quality",
            features_udf(text_or_empty()).alias("statistics"),
        )
        .distinct()
        .orderBy("draw", "quality", "statistics")
        .take(sample_rows)
    )
    features = np.array([example.statistics for example in examples]).reshape(
        -1, NUM_STATISTICS
    )
    return QualityModel(
        boosting.fit(features, np.array([example.quality for example in examples]))
    )


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute features for each text: size, entropy, byte class ratios, and word and line stats."""
    histograms = np.zeros((len(texts), 256))
    word_stats = np.zeros((len(texts), _NUM_WORD_STATISTICS))
    for row, text in enumerate(to_utf8_bytes(texts)):
        histograms[row] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        if words := text.lower().split():
            word_stats[row] = _word_statistics(words, text)
    sizes = histograms.sum(axis=1, keepdims=True)
    byte_probs = histograms / np.maximum(sizes, 1)
    entropies = -(byte_probs * np.log2(np.where(byte_probs > 0, byte_probs, 1))).sum(
        axis=1, keepdims=True
    )
    return np.hstack(
        [
            sizes,
            entropies,
            histograms @ _BYTE_CLASS_MASK / np.maximum(sizes, 1),
            word_stats,
        ]
    )


def _word_statistics(words: list[bytes], text: bytes) -> tuple[float, ...]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = list(Counter(words).values())
    return (
        len(words),
        lengths.sum() / len(words),
        lengths.max(),
        np.count_nonzero(lengths <= _MAX_SHORT_WORD_LENGTH) / len(words),
        len(frequencies) / len(words),
        frequencies.count(1) / len(frequencies),
        max(frequencies) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return pa.array(statistics(texts).tolist(), pa.list_(pa.float64()))
