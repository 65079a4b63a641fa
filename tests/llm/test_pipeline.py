"""End-to-end pipeline tests and checks of the invariants shared by all operators."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import concat, create_map, lit, raise_error

import corpus_pipeline
from billfold.llm import queries
from billfold.llm.exact_dedup import mark_exact_copies
from billfold.llm.language_id import identify_languages, train_languages
from billfold.llm.mixing import MixtureConfig, mix_documents
from billfold.llm.sharding import assign_shards
from billfold.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    make_document_rows,
    generate_text,
    collect_tuples,
)

DOCUMENT_JOBS = [
    queries.near_duplicates,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.token_lengths,
    queries.shard_manifest,
    queries.document_languages,
    queries.personal_data,
    queries.exact_copies,
    queries.source_mixture,
]
PASSTHROUGH_TRANSFORMS = {
    "exact": mark_exact_copies,
    "substring": remove_repeats,
    "shards": lambda df: assign_shards(df, 2),
    "mixing": lambda df: mix_documents(df, MixtureConfig({"source": {}})),
    "language": lambda df: identify_languages(df, train_languages(df)),
}
INTERNAL_COLUMN_NAMES = [
    "row",
    "id",
    "group",
    "bucket",
    "rank",
    "tie",
    "content",
    "range",
    "tokens",
    "_salt",
    "a.b",
]
OUTPUT_COLUMN_NAMES = [
    "kept",
    "Score",
    "shard",
    "size",
    "length",
    "domain",
    "epoch",
    "pii",
    "kept_bytes",
    "held_out",
]
SAMPLE_DOCUMENTS = make_document_rows(
    [generate_text(1, 50), generate_text(1, 50), generate_text(2, 50)]
)


def add_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ),
    )


def read_stage_table(output_dir, stage_name):
    return pq.read_table(output_dir / stage_name).to_pylist()


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, sample, token_ids, tmp_path
):
    packed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    lang_filtered, exact_deduped, near_deduped, mixed = (
        read_stage_table(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    input_by_id = {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    assert all(
        row == input_by_id[row["doc_id"]]
        for row in lang_filtered + exact_deduped + near_deduped + mixed
    )
    assert len(lang_filtered) == len(sample)

    min_id_by_text = {
        row["text"]: row["doc_id"]
        for row in sorted(lang_filtered, key=lambda row: -row["doc_id"])
    }
    assert sorted(row["doc_id"] for row in exact_deduped) == sorted(
        min_id_by_text.values()
    )
    expected_clusters = brute_force.expected_near_duplicate_rows(
        [(row["doc_id"], row["text"]) for row in exact_deduped], 80
    )
    assert sorted(row["doc_id"] for row in near_deduped) == sorted(
        doc_id for doc_id, *_, is_kept in expected_clusters if is_kept
    )
    assert len(near_deduped) < len(exact_deduped) < len(lang_filtered)
    assert {row["doc_id"] for row in mixed} < {row["doc_id"] for row in near_deduped}

    token_counts = Counter()
    for row in mixed:
        token_counts[row["doc_id"]] += len(token_ids(row["text"])) + 1
    assert (
        dict(collect_tuples(packed_df.groupBy("doc_id").sum("length"))) == token_counts
    )


def test_all_stages_handle_edge_case_documents_with_conflicting_columns(
    spark, tmp_path
):
    documents_df = add_conflicting_columns(
        create_dataframe(
            spark, [*EDGE_CASE_DOCUMENTS, (30, "Совсем другой язык", None, "web")]
        )
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).count()
    tables = [
        read_stage_table(tmp_path, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for row in sum(tables, []):
        assert list(row) == documents_df.columns and all(
            row[name] == name for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        )
        assert row["lang"] is not None
    lang_filtered, exact_deduped, near_deduped, _ = (
        Counter(row["doc_id"] for row in table) for table in tables
    )
    assert (
        Counter(row[0] for row in EDGE_CASE_DOCUMENTS) - lang_filtered
        == Counter([1, 2, 3, 4, None])
        and 30 not in lang_filtered
    )
    assert lang_filtered - exact_deduped == Counter(
        [7, None]
    ) and exact_deduped - near_deduped == Counter([6, 9])


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    unlabelled_df = create_dataframe(
        spark,
        [(doc_id, text, None, None) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS[:6]],
    )
    assert sorted(
        collect_tuples(
            corpus_pipeline.keep_known_languages(spark, unlabelled_df, ""), "doc_id"
        )
    ) == [(5,), (6,)]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", raise_error("a failure made up for the test").cast("string")
        )

    create_dataframe(spark, SAMPLE_DOCUMENTS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", corpus_pipeline.drop_exact_copies), ("two", failing_stage)],
    )
    with pytest.raises(PySparkException, match="made up"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", failing_stage), ("two", corpus_pipeline.pack_sequences)],
    )
    assert sorted(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)), "doc_id"
        )
    ) == [(0,), (2,)]


@pytest.mark.parametrize(
    "job", [queries.repeated_passages, queries.shard_manifest, corpus_pipeline.run]
)
def test_task_retries_after_emitting_output_are_idempotent(
    spark, tmp_path, monkeypatch, job
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("a failure made up for the test")

    def read_with_injected_failure(reader, path):
        df = original_read(reader, path)
        return (
            df.mapInArrow(fail_first_attempt, df.schema) if "text" in df.columns else df
        )

    documents = make_document_rows(
        f"{generate_text(seed % 20, 200)} {generate_text(seed % 30, 3)}"
        for seed in range(90)
    )
    create_dataframe(spark, documents).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = Counter(collect_tuples(job(spark, str(tmp_path))))
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", read_with_injected_failure)
    assert (
        Counter(collect_tuples(job(spark, str(tmp_path)))) == expected
        and (tmp_path / "failed").exists()
    )


@pytest.mark.parametrize("job", [*DOCUMENT_JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    add_conflicting_columns(create_dataframe(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_tuples(job(spark, str(tmp_path))) == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_jobs_tolerate_invalid_utf8_and_ignore_conflicting_columns(
    spark, tmp_path, job
):
    documents_df = create_dataframe(spark, SAMPLE_DOCUMENTS).withColumn(
        "text", concat("text", lit(b" 1 \xff\xc3").cast("string"))
    )
    documents_df.write.parquet(str(tmp_path / "plain/documents.parquet"))
    add_conflicting_columns(documents_df).write.parquet(
        str(tmp_path / "wide/documents.parquet")
    )
    assert Counter(collect_tuples(job(spark, str(tmp_path / "wide")))) == Counter(
        collect_tuples(job(spark, str(tmp_path / "plain")))
    )


@pytest.mark.parametrize("name", PASSTHROUGH_TRANSFORMS)
def test_extra_columns_pass_through_and_outputs_overwrite_conflicting_columns(
    spark, name
):
    documents_df = add_conflicting_columns(
        create_dataframe(spark, SAMPLE_DOCUMENTS)
    ).withColumn("meta", create_map("lang", "doc_id"))
    result_table = PASSTHROUGH_TRANSFORMS[name](documents_df).toArrow()
    assert len(
        {column.lower() for column in result_table.column_names}
    ) == result_table.num_columns and len(result_table) == len(SAMPLE_DOCUMENTS)
    for row in result_table.to_pylist():
        assert all(row[column] == column for column in INTERNAL_COLUMN_NAMES) and row[
            "meta"
        ] == [("en", row["doc_id"])]


@pytest.mark.parametrize("job", [queries.shard_manifest, queries.source_mixture])
def test_sharding_and_mixing_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_dir, job, capsys
):
    job(spark, sample_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
