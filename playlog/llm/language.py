"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's reference text.
Encoding a phrase costs about log2(reference length) bits, so the total cost per byte estimates the
cross-entropy and is comparable across references of different sizes. The language with the lowest
cross-entropy is predicted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    create_map,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    struct,
)

from playlog.llm.corpus import deterministic_uniform
from playlog.llm.kernels import (
    make_arrow_udf,
    text_or_empty,
    to_utf8_bytes,
    with_struct_fields,
)
from playlog.llm.suffix_automaton import TextBlocks, SuffixAutomaton
from playlog.operators.ranking import top_n

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 400
EXCERPT_CHARS = 160
MAX_LANGUAGES = 300
MIN_SCORE = 0.1
# Shorter texts have too few phrases for a reliable score, so they bypass the score threshold.
MIN_SCORING_BYTES = 64

_BYTE_VALUES = 256
_NON_LETTER_PATTERN = r"[^\pL\pM]{2,}|[^\pL\pM ]"
_PREDICTION_FIELDS = ("lang_pred", "score", "margin")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``margin`` for each full text, without a shuffle.

        The score is the fraction of bits the predicted language saves over the raw text, and the
        margin is the fraction saved over the runner-up. Both are in [0, 1]. Ties are broken by
        language name. Null texts and texts without letters get ``und`` and zeros, as does every
        text if the model has no languages. Duplicate rows are preserved.
        """
        schema = "lang_pred string, score double, margin double"
        predict_udf = make_arrow_udf(docs.sparkSession, self.predict, schema)
        return with_struct_fields(
            docs, predict_udf(text_or_empty(text_col)), *_PREDICTION_FIELDS
        )

    def keep(
        self,
        docs: DataFrame,
        languages: list[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to rows predicted to be in ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all trained languages. The default threshold rejects text that
        fits no language, such as random letters. Very short texts bypass the threshold. ``und`` is
        kept only if explicitly requested, even if it was a training label.
        """
        allowed_langs = (
            sorted(self.automata.keys() - {UNDETERMINED})
            if languages is None
            else languages
        )
        predictions_df = self.identify(docs.select("text", struct("*").alias("row")))
        is_short = octet_length("row.text") < MIN_SCORING_BYTES
        is_accepted = col("lang_pred").isin(allowed_langs) & (
            (col("score") >= min_score) | is_short
        )
        return predictions_df.filter(is_accepted).select("row.*")

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language, score and margin for each text."""
        entropies = self.entropies(texts)
        # Pad with two max-value columns so that a best and a runner-up always exist.
        padded = np.hstack([entropies, np.full((len(texts), 2), np.finfo(float).max)])
        labels = np.array([*self.automata, UNDETERMINED], object)[padded.argmin(axis=1)]
        best, runner_up = np.sort(padded, axis=1)[:, :2].T
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        fields = [
            pa.array(np.where(has_letter, labels, UNDETERMINED), pa.string()),
            pa.array(np.clip(1 - best / 8, 0, 1) * has_letter),
            pa.array((1 - best / np.where(runner_up > 0, runner_up, 1)) * has_letter),
        ]
        return pa.StructArray.from_arrays(fields, _PREDICTION_FIELDS)

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Estimate the cross-entropy in bits per byte for each text (row) and language (column)."""
        blocks = TextBlocks(_normalize_texts(texts))
        bits = np.empty((len(texts), len(self.automata)))
        for lang_index, automaton in enumerate(self.automata.values()):
            phrase_bits = math.log2(automaton.size + _BYTE_VALUES)
            bits[:, lang_index] = automaton.count_phrases(blocks) * phrase_bits
        return bits / np.maximum(blocks.sizes, 1)[:, None]


def train(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The model is fitted on a bounded sample: up to ``sample_documents`` rows per language, selected
    by hash, and ``excerpt_chars`` characters per row, starting at a hash-derived offset. Excerpts
    are deduplicated. To bound the model's size, exceeding ``max_languages`` raises an error.
    """
    sample_key = deterministic_uniform()
    text = text_or_empty()
    labelled_df = docs.filter(col("lang").isNotNull() & text.rlike(r"\p{L}"))
    lang_counts = labelled_df.groupBy("lang").count().take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not lang_counts:
        return LanguageModel({})

    # Downsample each language first so that few rows need ranking, regardless of corpus size.
    rates = [
        value
        for lang, count in lang_counts
        for value in (lang, 2 * sample_documents / count)
    ]
    start = pmod(F.hash(text), greatest(length(text) - excerpt_chars, lit(1))) + 1
    is_sampled = sample_key < create_map(*map(lit, rates))[col("lang")]
    excerpts_df = labelled_df.filter(is_sampled).select(
        "lang",
        sample_key.alias("draw"),
        text.substr(start, lit(excerpt_chars)).alias("excerpt"),
    )
    references = sorted(
        top_n(excerpts_df, ["lang"], ["draw", "excerpt"], sample_documents)
        .groupBy("lang")
        .agg(array_sort(collect_set("excerpt")))
        .collect()
    )
    return LanguageModel(
        {
            lang: SuffixAutomaton(b"\n".join(_normalize_texts(pa.array(excerpts))))
            for lang, excerpts in references
        }
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and replace every run of non-letters with a single space."""
    return to_utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_LETTER_PATTERN, " ")
    )
