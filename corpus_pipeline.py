"""Pipeline from raw documents to packed training sequences, built on ``playlog.llm`` operators.

Each stage takes a Spark session, the previous stage's output, and the corpus directory used to
train the two classifiers. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from playlog.execution import materialize
from playlog.llm import line_dedup, queries, simhash
from playlog.llm.corpus import read_documents


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not in a corpus language."""
    return queries.language_model(spark, sf_dir).keep(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, treating null text as empty."""
    return queries.quality_model(spark, sf_dir).keep(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in its first document, and update ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    deduped_df = line_dedup.dedup_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Documents with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, each with its position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty corpus produces an empty result.

    Each stage's output is materialized as Parquet in the checkpoint directory for the next stage.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
