"""Licence detection by matching digests of canonicalized text, using only Spark built-ins.

Canonicalization lowercases a text, normalizes spelling and concatenates the words without
separators. Copyright lines and list markers are removed. Matching therefore ignores line wrapping,
comment markers, quotes, dashes and the copyright holder, but is sensitive to any change of wording.
"""

from collections.abc import Iterator
from itertools import chain, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_sort,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    create_map,
    explode_outer,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
)

from playlog.execution import materialize_with_metrics
from playlog.llm import licence_texts as known
from playlog.llm.kernels import text_or_empty

MAX_BROADCAST_BYTES = 32 * 2**20

_WORD_PATTERN = r"[\p{L}\p{N}]+|&"
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n]*?"
_COPYRIGHT_PATTERN = (
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*\d{4})[^\n]*"
)
_RIGHTS_RESERVED_PATTERN = rf"(?:\n{_LINE_PREFIX_PATTERN}all rights reserved)?"
_LIST_MARKER_PATTERN = r"(?:\d{1,2}[.)]|\([a-z]\))[ \t]"
_IGNORED_PATTERN = rf"\n{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"


def scan(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, canonical ``digest``, ``licence`` and ``licences`` for each document.

    ``licence`` is the licence matching the entire text, if any. ``licences`` is the sorted list of
    licences matching the entire text or a whole paragraph or line, which covers embedded notices.
    Mentions within a sentence are not detected. ``catalogue`` has a ``licence`` and a ``digest``
    for each text variant, as returned by :func:`build_catalogue`, and defaults to
    :func:`built_in_catalogue`. If licences share a digest, the name that sorts first is used.

    Null text is treated as empty, and a text without words matches nothing. Rows are deduplicated
    by id (including null) and canonical form. Other columns are ignored.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup_df, metrics = materialize_with_metrics(
        catalogue.groupBy(col("digest").alias("part")).agg(
            F.min("licence").alias("found")
        ),
        bytes=F.sum(octet_length("part") + octet_length("found")),
    )
    if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        lookup_df = broadcast(lookup_df)

    lines = col("lines")
    paragraphs = transform(split(lines, "\n\n"), _remove_newlines)
    parts = array_union(paragraphs, split(lines, "\n"))
    digests_df = docs.select(
        "doc_id", canonicalize_lines(text_or_empty()).alias("lines")
    ).select(
        "doc_id",
        _digest(_remove_newlines(lines)).alias("digest"),
        transform(parts, _digest).alias("parts"),
    )
    exploded_parts = explode_outer(array_prepend("parts", col("digest"))).alias("part")
    return (
        digests_df.select("doc_id", "digest", exploded_parts)
        .join(lookup_df, "part", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(col("part") == col("digest"), col("found"))).alias("licence"),
            array_sort(collect_set("found")).alias("licences"),
        )
    )


def canonicalize_lines(text: Column) -> Column:
    """Canonicalize each line of ``text``, keeping the newlines between them."""
    spelling_map = create_map(
        *map(lit, chain.from_iterable(known.SPELLING_VARIANTS.items()))
    )

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*known.SPELLING_VARIANTS), spelling_map[word]).otherwise(
            word
        )

    def canonicalize_line(line: Column) -> Column:
        return array_join(
            transform(
                regexp_extract_all(line, lit(_WORD_PATTERN), 0), normalize_spelling
            ),
            "",
        )

    cleaned_text = regexp_replace(
        concat(lit("\n"), lower(text)), _IGNORED_PATTERN, "\n"
    )
    return array_join(transform(split(cleaned_text, "\n"), canonicalize_line), "\n")


def build_catalogue(texts_df: DataFrame) -> DataFrame:
    """Return ``licence`` and canonical ``digest``, dropping rows with a null name or no words."""
    canonical_df = texts_df.select(
        "licence", _remove_newlines(canonicalize_lines(text_or_empty())).alias("form")
    )
    valid_df = canonical_df.filter(col("licence").isNotNull() & (col("form") != ""))
    return valid_df.select("licence", _digest(col("form")).alias("digest"))


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue.

    It covers common licence texts and headers, with and without a title, and one-sentence notices.
    """
    text_rows = list(known.LICENCE_TEXTS.items())
    for licence, short_name in _iter_licence_names():
        for name in (short_name, f"{short_name} License"):
            notices = product(
                known.NOTICE_SUBJECTS,
                known.NOTICE_VERBS,
                ["under"],
                known.NOTICE_ARTICLES,
                [name],
            )
            text_rows += [(licence, " ".join(words)) for words in notices]
            if text := known.LICENCE_TEXTS.get(licence):
                text_rows += [
                    (licence, f"{article} {name}\n{text}") for article in ("", "The")
                ]
        text_rows.append((licence, f"SPDX-License-Identifier: {licence}"))
    digest_rows = [
        (licence, digest)
        for licence, digests in known.DIGESTS.items()
        for digest in digests
    ]

    def create_df(pairs: list[tuple[str, str]], value_col: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*pairs)), names=["licence", value_col])
        )

    return build_catalogue(create_df(text_rows, "text")).union(
        create_df(digest_rows, "digest")
    )


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``<licence>.txt`` files, as in the SPDX licence list."""
    texts_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        texts_df.select(name.alias("licence"), col("value").alias("text"))
    )


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    alias_map = {licence: [] for licence in known.LICENCE_TEXTS} | known.LICENCE_ALIASES
    for short_name, (full_name, versions) in known.VERSIONED_LICENCES.items():
        for version in versions:
            variants = product(
                [short_name, full_name],
                ["", "v", "version"],
                [f"{version}", f"{version}.0"],
            )
            alias_map[f"{short_name}-{version}.0"] = [
                " ".join(words) for words in variants
            ]
    for code, terms in known.CREATIVE_COMMONS.items():
        for version, scope in known.CREATIVE_COMMONS_VERSIONS.items():
            full_name = f"Creative Commons {terms} {version}"
            alias_map[f"CC-{code}-{version}"] = [full_name, f"{full_name} {scope}"]
    return (
        (licence, name)
        for licence, aliases in alias_map.items()
        for name in [licence, *aliases]
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"), lit(""))


def _digest(form: Column) -> Column:
    return sha2(form, 256)
