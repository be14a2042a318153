"""Queries that run each operator with production parameters on the full tables of a corpus folder.

When an operator's output is as large as the corpus, the query returns digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from playlog.llm import (
    bpe,
    language,
    licences,
    line_dedup,
    packing,
    quality,
    search,
    simhash,
)
from playlog.llm.corpus import held_out, read_documents, read_table
from playlog.llm.kernels import text_or_empty
from playlog.llm.token_counts import count_tokens
from playlog.llm.vocabulary import resolve_tokenizer_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
END_OF_DOCUMENT_ID = 1
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizers)
    return bpe.round_trip(read_documents(spark, folder), tokenizer_path).select(
        "doc_id",
        bpe.count_token_ids().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers)
    return count_tokens(read_documents(spark, folder), tokenizer_path).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical digest and its whole-text and embedded licence matches."""
    return licences.scan(read_documents(spark, folder)).select(
        "doc_id",
        "digest",
        col("licence").alias("whole_text_licence"),
        size("licences").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model(spark: SparkSession, folder: str) -> language.LanguageModel:
    """Train the language identification model on the documents that are not held out."""
    return language.train(read_table(spark, folder, "documents").filter(~held_out()))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    predictions = language_model(spark, folder).identify(read_documents(spark, folder))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "margin"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return quality.train(read_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = quality_model(spark, folder).score(read_documents(spark, folder))
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs``, preserving source proportions, and add a checksum of each chunk's ids."""
    chunks = packing.pack(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers), END_OF_DOCUMENT_ID
    )
    doc_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks.select(*doc_cols, "sequence_id", "offset", "source", "ids")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in the training sequences."""
    return pack_documents(read_documents(spark, folder), tokenizers).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = search.quantize(read_table(spark, folder, "embeddings"))
    return search.top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


# Reference implementations in DuckDB SQL, for the queries that have one.

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM numbered
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""
