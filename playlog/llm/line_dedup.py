"""Cross-document line deduplication, backed by an index with incremental inserts and deletes.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key is
*repeated* if it has at least ``min_chars`` code points and occurs in two or more documents. Its
lines are kept only in its *owner*, the document with the smallest id among those containing it.
Keys are compared by their SHA-256 digest, truncated to 128 bits.
"""

import hashlib
import json
import math
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from playlog.execution import materialize, materialize_with_metrics, ship_library
from playlog.llm import cuckoo
from playlog.llm.kernels import (
    make_arrow_udf,
    text_or_empty,
    unique_column_name,
    to_utf8_bytes,
)
from playlog.operators.joins import join_skewed
from playlog.sources import files
from playlog.sources.inputs import create_empty_df

MIN_CHARS = 10
PROBES_PER_LANE = 2**14

_KEY_BYTES = 16
_LINE_KEYS_TYPE = pa.list_(
    pa.struct([("key", pa.binary()), ("positions", pa.list_(pa.int32()))])
)
_TABLE_SCHEMAS = {
    "holders": "doc_id long, key binary",
    "counts": "key binary, refs long, owner long",
    "filters": "shard long, tags binary",
}
_SETTINGS = ("min_chars", "shards", "repeated")


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, with_counts: bool = True
) -> DataFrame:
    """Index ``docs`` and remove their repeated lines; see :meth:`LineIndex.dedup`."""
    lines = materialize(_extract_line_keys(docs, min_chars))
    index = LineIndex.empty(docs.sparkSession, min_chars)._insert(lines)
    return _remove_lines(docs, index._lines_to_drop(lines), with_counts)


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of the lines repeated across documents. Each update returns a new index.

    ``holders`` maps documents to their keys, and ``counts`` stores each key's exact reference
    count and owner. ``filters`` stores the repeated keys in one cuckoo filter per shard: a key is
    inserted when its count reaches two and deleted when it drops below two. The filters rule out
    most lines using three to six bytes per repeated key, and ``counts`` removes false positives.

    The index never modifies the source text, so deleting an owner transfers ownership to the next
    document that contains the key.
    """

    holders: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int
    shards: int = 1
    repeated: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = MIN_CHARS) -> Self:
        """Create an empty index."""
        tables = {
            name: create_empty_df(spark, StructType.fromDDL(ddl))
            for name, ddl in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_chars=min_chars)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an index written to ``folder`` by :meth:`save`."""
        tables = {
            n: spark.read.schema(ddl).parquet(f"{folder}/{n}")
            for n, ddl in _TABLE_SCHEMAS.items()
        }
        return cls(
            **tables, **json.loads(files.read_text(spark, f"{folder}/index.json"))
        )

    def save(self, folder: str) -> Self:
        """Write the index to a new folder, compacting its incremental updates, and reload it."""
        spark = self.counts.sparkSession
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        settings = {name: getattr(self, name) for name in _SETTINGS}
        files.create_text_file(spark, f"{folder}/index.json", json.dumps(settings))
        return self.load(spark, folder)

    def insert(self, docs: DataFrame) -> Self:
        """Add documents. Null ids and ids with indexed keys are skipped, so replays are safe."""
        lines = _extract_line_keys(docs, self.min_chars).select("doc_id", "key")
        return self._insert(
            materialize(lines.join(self.holders, "doc_id", "left_anti"))
        )

    def delete(self, docs: DataFrame) -> Self:
        """Remove the documents with these ``doc_id`` values. Unknown and null ids are ignored."""
        doc_ids = materialize(docs.select("doc_id"))
        holders = self.holders.join(doc_ids, "doc_id", "left_anti")
        deleted_refs = self.holders.join(doc_ids, "doc_id", "left_semi")
        decrements = materialize(
            deleted_refs.groupBy("key").agg(count("*").alias("lost"))
        )
        new_counts = _count_documents_per_key(
            join_skewed(holders, decrements, ["key"], "left_semi")
        )
        refs = coalesce("refs", lit(0))
        changes = decrements.join(new_counts, "key", "left").select(
            "key",
            refs.alias("refs"),
            "owner",
            (refs + col("lost")).alias("refs_before"),
        )
        return self._changed(holders, changes)

    def dedup(self, docs: DataFrame, with_counts: bool = True) -> DataFrame:
        """Remove repeated lines owned by another document from each original ``text``.

        ``with_counts`` adds ``n_lines`` (before deduplication) and ``n_dropped``. Every row is
        preserved, even if all its lines are dropped. Null text becomes an empty string, which
        counts as one empty line. Duplicate lines within a document are all kept or all dropped.
        Rows with the same id count as one document and are not deduplicated against each other.
        Rows with a null id keep all their lines.
        """
        lines = materialize(_extract_line_keys(docs, self.min_chars))
        return _remove_lines(docs, self._lines_to_drop(lines), with_counts)

    def _insert(self, lines: DataFrame) -> Self:
        previous_counts = self.counts.toDF("key", "refs_before", "owner_before")
        refs_before = coalesce("refs_before", lit(0))
        changes = (
            _count_documents_per_key(lines)
            .join(previous_counts, "key", "left")
            .select(
                "key",
                (refs_before + col("refs")).alias("refs"),
                least("owner", "owner_before").alias("owner"),
                refs_before.alias("refs_before"),
            )
        )
        return self._changed(
            self.holders.unionByName(lines.select("doc_id", "key")), changes
        )

    def _changed(self, holders: DataFrame, changes: DataFrame) -> Self:
        """Return a new index with ``changes`` merged into the counts and applied to the filters."""
        delta = _is_repeated().cast("int") - _is_repeated("refs_before").cast("int")
        changes, metrics = materialize_with_metrics(changes, steps=F.sum(delta))
        counts = self.counts.join(changes, "key", "left_anti").unionByName(
            changes.filter(col("refs") > 0).drop("refs_before")
        )
        num_repeated = self.repeated + (metrics["steps"] or 0)
        num_shards, filters = self.shards, self.filters
        filter_updates = changes.select("key", delta.alias("step")).filter(
            col("step") != 0
        )
        if num_repeated > num_shards * cuckoo.CAPACITY:
            num_shards = max(2 * num_shards, math.ceil(num_repeated / cuckoo.CAPACITY))
            filters = filters.limit(0)
            filter_updates = counts.filter(_is_repeated()).select(
                "key", lit(1).alias("step")
            )

        ship_library(counts.sparkSession)
        filters = (
            filter_updates.select(_shard_id(num_shards), _key_hash(), "step")
            .groupBy("shard")
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )
        tables = {"holders": holders, "counts": counts, "filters": materialize(filters)}
        return replace(self, **tables, shards=num_shards, repeated=num_repeated)

    def _maybe_repeated(self, lines: DataFrame) -> DataFrame:
        """Return the lines that match their shard's cuckoo filter, including false positives.

        Each shard's probes are salted into buckets (lanes) according to its row count, and the
        filter is replicated to each bucket. This avoids skew even if a line is in every document.
        """
        probes = lines.select("*", _shard_id(self.shards))
        salt_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(count("*") / PROBES_PER_LANE).alias("lanes")
            )
        )
        salt = pmod(xxhash64("doc_id", "key"), col("lanes")).alias("lane")
        all_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        filter_replicas = self.filters.join(salt_counts, "shard").select(
            "shard", all_salts, "tags"
        )
        return (
            join_skewed(probes, salt_counts, ["shard"])
            .select("shard", salt, _key_hash(), *lines.columns)
            .groupBy("shard", "lane")
            .cogroup(filter_replicas.groupBy("shard", "lane"))
            .applyInArrow(_probe_filter, lines.schema)
        )

    def _lines_to_drop(self, lines: DataFrame) -> DataFrame:
        return materialize(
            join_skewed(
                self._maybe_repeated(lines), self.counts.filter(_is_repeated()), ["key"]
            )
            .filter(col("doc_id") != col("owner"))
            .groupBy("doc_id", "version")
            .agg(flatten(collect_set("positions")).alias("positions"))
        )


def _remove_lines(
    docs: DataFrame, lines_to_drop: DataFrame, with_counts: bool
) -> DataFrame:
    drop_col, lines_col, keep_col = (
        unique_column_name(docs, name) for name in ("drop", "split", "kept")
    )
    join_condition = [
        col("doc_id") == col(drop_col).doc_id,
        _content_hash() == col(drop_col).version,
    ]
    drop_positions = coalesce(col(drop_col).positions, array().cast("array<int>"))
    output_cols = {
        "text": array_join(transform(keep_col, lambda i: col(lines_col)[i]), "\n")
    }
    if with_counts:
        output_cols["n_lines"] = size(lines_col).cast("long")
        output_cols["n_dropped"] = size(drop_positions).cast("long")
    return (
        docs.join(
            lines_to_drop.select(struct("*").alias(drop_col)), join_condition, "left"
        )
        .withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumn(
            keep_col,
            array_except(sequence(lit(0), size(lines_col) - 1), drop_positions),
        )
        .withColumns(output_cols)
        .drop(drop_col, lines_col, keep_col)
    )


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's distinct keys of at least ``min_chars``, with their line positions."""
    kernel = partial(_compute_line_keys_batch, min_chars=min_chars)
    line_keys_udf = make_arrow_udf(
        docs.sparkSession, kernel, "array<struct<key: binary, positions: array<int>>>"
    )
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        _content_hash(),
        line_keys_udf(text_or_empty()).alias("keys"),
    )
    return keyed_docs.select("doc_id", "version", inline("keys"))


def _compute_line_keys_batch(texts: pa.Array, min_chars: int) -> pa.Array:
    keys = []
    for text in to_utf8_bytes(texts):
        positions_by_key = defaultdict(list)
        for position, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                positions_by_key[hashlib.sha256(key).digest()[:_KEY_BYTES]].append(
                    position
                )
        keys.append(list(positions_by_key.items()))
    return pa.array(keys, _LINE_KEYS_TYPE)


def _count_documents_per_key(holders: DataFrame) -> DataFrame:
    return holders.groupBy("key").agg(
        count("*").alias("refs"), F.min("doc_id").alias("owner")
    )


def _is_repeated(refs_col: str = "refs") -> Column:
    return col(refs_col) > 1


def _content_hash() -> Column:
    """Hash the text to distinguish rows that have the same id but different content."""
    return xxhash64("text").alias("version")


def _shard_id(shards: int) -> Column:
    return pmod(F.hash("key").cast("long"), lit(shards)).alias("shard")


def _key_hash() -> Column:
    return shiftrightunsigned(xxhash64("key"), 1).alias("hash")


def _update_filter(
    shard: tuple[pa.Scalar], steps: pa.Table, stored: pa.Table
) -> pa.Table:
    cuckoo_filter = cuckoo.CuckooFilter(*stored["tags"].to_pylist())
    for delta, key_hash in sorted(
        zip(steps["step"].to_pylist(), steps["hash"].to_pylist())
    ):
        apply_update = cuckoo_filter.insert if delta > 0 else cuckoo_filter.delete
        apply_update(key_hash)
    return pa.table({"shard": [shard[0].as_py()], "tags": [cuckoo_filter.to_bytes()]})


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo_filter = cuckoo.CuckooFilter(*stored["tags"].to_pylist())
    matches = probes.filter(cuckoo_filter.contains(probes["hash"].to_numpy()))
    return matches.drop_columns(["shard", "lane", "hash"])
