"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

If two fingerprints are within distance d, some value is within ceil(d / 2) bits of both. Each
distinct fingerprint is therefore expanded into all such bit-flip variants, which act as blocking
keys: only fingerprints that share a variant are compared. Grouping reads the texts once and never
shuffles them.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    struct,
    xxhash64,
)

from playlog.execution import materialize, materialize_with_metrics
from playlog.graphs.identity import connected_components
from playlog.llm.kernels import (
    make_arrow_udf,
    text_or_empty,
    unique_column_name,
    to_utf8_bytes,
)
from playlog.llm.shingles import shingle_hashes
from playlog.operators.joins import join_skewed

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_FINGERPRINT_BITS = 64
_VARIANTS_PER_TASK = 2_000_000


def fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a long ``fingerprint`` column: the bitwise majority vote of each text's shingle hashes.

    Tied bits are 0. A null text, or one without words, has fingerprint 0.
    """
    kernel = partial(_fingerprint_batch, shingle_words=shingle_words)
    fingerprint_udf = make_arrow_udf(docs.sparkSession, kernel, "long")
    return docs.withColumn("fingerprint", fingerprint_udf(text_or_empty()))


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(to_utf8_bytes(texts)):
        hashes = shingle_hashes(text, shingle_words)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, _FINGERPRINT_BITS)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ID in the connected component. Texts without words get no
    special treatment. Duplicate rows are preserved. Rows with a null ID are grouped but never
    supply the ``component_id``, so it is null if a component contains only such rows.
    """
    fingerprints = fingerprint(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each group from :func:`near_duplicate_groups`.

    Null IDs sort last, and ties are broken by a hash of the text. Rows with the same ID and text
    are deduplicated. All columns are returned unchanged.
    """
    key = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(
        key, concat_ws(" ", "doc_id", xxhash64(text_or_empty()))
    )
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", key)
    fingerprints = fingerprint(
        keyed_docs.select(sort_key.alias("doc_id"), "text"), shingle_words
    )
    groups = group_fingerprints(materialize(fingerprints.drop("text")), max_distance)
    first_rows = groups.filter(col("doc_id") == col("component_id")).select("doc_id.*")
    canonical_keys, metrics = materialize_with_metrics(
        first_rows.groupBy(key).count(), repeats=count_if(col("count") > 1)
    )
    if metrics["repeats"]:
        # Each task deduplicates map-side first, and the join then reuses this shuffle.
        keyed_docs = keyed_docs.dropDuplicates([key])
    return keyed_docs.join(canonical_keys.select(key), key, "left_semi").drop(key)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so any number of exact duplicates is processed as one row.
    """
    distinct_df, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        rows=count("*"),
    )
    num_partitions = math.ceil(
        (metrics["rows"] + 1)
        * len(_build_flip_masks(max_distance))
        / _VARIANTS_PER_TASK
    )
    edges = find_spanning_edges(distinct_df, max_distance, num_partitions)
    components = connected_components(edges).toDF("fingerprint", "component")

    min_ids = (
        components.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("leader"))
    )
    labeled = distinct_df.join(
        join_skewed(components, min_ids, ["component"]), "fingerprint", "left"
    )
    labels = labeled.select(
        "fingerprint", coalesce("leader", "first_id").alias("component_id")
    )
    return join_skewed(fingerprints, labels, ["fingerprint"])


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, num_partitions: int = 1
) -> DataFrame:
    """Return enough verified edges to connect all distinct fingerprints within ``max_distance``.

    In any matching pair, one fingerprint is within ``max_distance // 2`` bits of a shared variant.
    It matches every other fingerprint with that variant, so connecting each to the one closest to
    the variant is sufficient. A variant has at most one row per flip mask, so there are no hot
    keys. Several variants may yield the same edge; the connected components step deduplicates them.

    Variants far outnumber fingerprints, so they are generated in ``num_partitions`` partitions and
    sorted in at least as many, regardless of ``spark.sql.shuffle.partitions``.
    """
    shuffle_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        distinct_df.repartition(num_partitions, "fingerprint")
        .select(
            "fingerprint", explode(lit(_build_flip_masks(max_distance))).alias("flip")
        )
        .select(col("fingerprint").bitwiseXOR(col("flip")).alias("variant"), "flip")
        .repartition(max(num_partitions, shuffle_partitions), "variant")
    )
    closest_mask = first("flip").over(
        Window.partitionBy("variant")
        .orderBy(bit_count("flip"), "flip")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate_pairs = variants.select(
        col("variant").bitwiseXOR(col("flip")).alias("source"),
        col("variant").bitwiseXOR(closest_mask).alias("target"),
    )
    distance = bit_count(col("source").bitwiseXOR(col("target")))
    return candidate_pairs.filter(distance.between(1, max_distance))


def _build_flip_masks(max_distance: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``ceil(max_distance / 2)`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), num_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)
