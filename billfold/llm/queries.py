"""Predefined jobs that each apply one operator to a full table in ``data_dir`` and return results covering every row.

Where a job has a ``_SQL`` constant, that DuckDB query is an independent reference implementation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from billfold.llm import recipe
from billfold.llm.embedding_dedup import EmbeddingDedupConfig, cluster_similar_vectors
from billfold.llm.exact_dedup import mark_exact_copies
from billfold.llm.language_id import identify_languages, train_languages
from billfold.llm.mixing import mix_documents, word_count
from billfold.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from billfold.llm.packing import pack, tokenize_into_pieces
from billfold.llm.pii import detect_pii, train_pii_model
from billfold.llm.rows import text_or_empty
from billfold.llm.sharding import assign_shards
from billfold.llm.substring_dedup import SubstringDedupConfig, remove_repeats
from billfold.llm.token_counts import length_histogram
from billfold.session import cut_lineage
from billfold.sources.storage import escape_glob

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS other_id
    FROM usable one JOIN usable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), NearDedupConfig(percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in duplicate substrings of at least 200 bytes, with a digest of the remaining text."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_corpus_table(spark, data_dir), SubstringDedupConfig(min_bytes=200)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    chunks = tokenize_into_pieces(
        read_corpus_table(spark, data_dir),
        recipe.load_encoder(),
        recipe.CONTEXT_TOKENS,
        recipe.END_ID,
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), recipe.CONTEXT_TOKENS
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact histogram of document lengths in tokens, with quantiles and truncated totals."""
    return length_histogram(read_corpus_table(spark, data_dir), recipe.load_encoder())


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster within its label, using a cosine similarity threshold of 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return cluster_similar_vectors(
        embeddings, EmbeddingDedupConfig(cosine=0.93), within=col("label")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by row count. Adding a shard redistributes all rows."""
    entries = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (
            octet_length(text_or_empty()).cast("long") + recipe.RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        "source",
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(cut_lineage(entries), recipe.SHARDS)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents flagged ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        train_languages(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the regex-matched spans."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(documents, train_pii_model(documents)).select(
        "doc_id",
        *map(count_matches, ["email", "ip", "card", "phone"]),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text and flag the document with the largest ID in each group as ``kept``."""
    flagged = mark_exact_copies(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), keep="largest"
    )
    return flagged.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mixture."""
    n_tokens = word_count(text_or_empty()).alias("n_tokens")
    entries = read_corpus_table(spark, data_dir).select(
        "doc_id", recipe.source_domain(), "lang", "source", n_tokens
    )
    return mix_documents(cut_lineage(entries), recipe.MIXTURE, tokens=col("n_tokens"))
