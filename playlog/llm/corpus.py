"""Corpus table readers and the training/held-out document split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

from playlog.sources.inputs import input_path, repartition_if_small

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(input_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning small inputs so that text processing uses all cores."""
    path = input_path(folder, "documents")
    return repartition_if_small(spark.read.parquet(path), path, "doc_id")


def held_out() -> Column:
    """Return whether a document is in the 25% held out from training. Null ids are held out."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    return coalesce(fold == HELD_OUT_FOLD, lit(True))


def deterministic_uniform() -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1) for reproducible sampling."""
    return pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
