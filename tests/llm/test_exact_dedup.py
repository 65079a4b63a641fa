from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from billfold.llm.exact_dedup import fold_case_and_space, mark_exact_copies
from billfold.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.helpers import assert_table_equal
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    force_many_partitions,
    make_document_rows,
    generate_text,
    run_sql_on_table,
    collect_tuples,
)

# A third of the rows have the same text; the rest share a common prefix.
SKEWED_DOCUMENTS = make_document_rows(
    "frequent" if i % 3 == 0 else f"{generate_text(0, 30)} {i % 1000}"
    for i in range(3000)
)


def assert_duplicates_marked(actual, documents, select_keep_id, normalize=str):
    assert Counter(row[:4] for row in actual) == Counter(documents)
    for content, group_size in Counter(
        normalize(row[1] or "") for row in documents
    ).items():
        group = [row for row in actual if normalize(row[1] or "") == content]
        keep_id = select_keep_id(
            (row[0] for row in group if row[0] is not None), default=None
        )
        assert {row[4:6] for row in group} == {(keep_id, group_size)}
        assert [row[0] for row in group if row[6]] == [keep_id]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    assert_table_equal(
        exact_copies(spark, sample_dir),
        run_sql_on_table(documents, "documents", EXACT_COPIES_SQL),
    )


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "documents", [EDGE_CASE_DOCUMENTS, SKEWED_DOCUMENTS], ids=["odd", "skewed"]
)
def test_keeps_one_row_per_duplicate_group(spark, documents, keep, best):
    with force_many_partitions(spark):
        assert_duplicates_marked(
            collect_tuples(
                mark_exact_copies(create_dataframe(spark, documents), keep=keep)
            ),
            documents,
            best,
        )


def test_normalization_merges_groups_and_preserves_original_text(spark):
    actual = collect_tuples(
        mark_exact_copies(
            create_dataframe(spark, EDGE_CASE_DOCUMENTS), fold_case_and_space
        )
    )
    assert_duplicates_marked(
        actual, EDGE_CASE_DOCUMENTS, min, lambda text: " ".join(text.lower().split())
    )


def test_hot_key_and_common_prefix_do_not_skew_partitions(spark):
    with force_many_partitions(spark):
        marked_df = mark_exact_copies(create_dataframe(spark, SKEWED_DOCUMENTS)).select(
            "kept", spark_partition_id()
        )
        assert (
            max(
                Counter(
                    partition_id for _, partition_id in collect_tuples(marked_df)
                ).values()
            )
            < len(SKEWED_DOCUMENTS) / 7
        )
