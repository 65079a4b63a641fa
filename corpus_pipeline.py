"""Convert raw documents to packed training sequences in five stages, writing a Parquet table after each.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, regardless of name. Null, empty and duplicate values are handled as documented by the
operators in ``billfold.llm``, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32

from billfold.llm import recipe
from billfold.llm.exact_dedup import mark_exact_copies
from billfold.llm.language_id import LETTER, identify_languages, train_languages
from billfold.llm.mixing import mix_documents
from billfold.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from billfold.llm.packing import pack, tokenize_into_pieces
from billfold.llm.queries import read_corpus_table
from billfold.session import build_session, new_work_folder, use_default_settings
from billfold.sources.versioned import VersionedTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Text in a known language scores about 1, a tie between two languages 0.5, and an unknown language about 0.2.
MIN_LANGUAGE_SCORE = 0.35
_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to alias pass-through columns, avoiding name collisions, and return only the input columns."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _INPUT_COLUMNS else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no labelled language, and fill in a missing ``lang``.

    If no document is labelled, no model can be trained, so every document containing a letter is kept.
    """
    model = train_languages(docs)
    if not model:
        return docs.filter(col("text").rlike(LETTER))
    scored_df = identify_languages(docs, model)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).withColumn(
        "lang", coalesce("lang", "lang_pred")
    )


@_preserve_columns
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest ID."""
    return mark_exact_copies(docs).filter("kept")


@_preserve_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest ID per connected component."""
    return drop_near_duplicates(docs, NearDedupConfig(percent=80))


@_preserve_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the recipe's mixture weights, returning one row per sampled copy."""
    return mix_documents(docs.select("*", recipe.source_domain()), recipe.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ``ids``, checksum and position in a sequence."""
    chunks_df = tokenize_into_pieces(
        docs, recipe.load_encoder(), recipe.CONTEXT_TOKENS, recipe.END_ID
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")), recipe.CONTEXT_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing their tables to ``output`` (by default a new shared folder).

    Stages whose table is already committed are skipped, so an interrupted run can be resumed.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    with use_default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        for name, stage in STAGES:
            table = VersionedTable(spark, f"{output}/{name}")
            if not table.exists():
                table.replace(stage(spark, docs, sf_dir))
            docs = table.read()
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
