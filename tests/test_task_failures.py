"""Tests that job output is unchanged when every input-reading task fails once after emitting its rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from billfold.queries.catalog import all_queries
from tests.helpers import assert_table_equal


@pytest.mark.parametrize(
    "name",
    [
        "invoice_flow_backfill",
        "file_parse",
        "file_ingest_merge",
        "kie_errors",
        "duplicate_invoice_clusters",
        "stream_invoice_register",
        "stream_schema_evolution",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("a failure made up for the test")

    def inject_task_failure(read_parquet):
        def parquet(reader, *paths):
            df = read_parquet(reader, *paths)
            return (
                df.mapInArrow(fail_first_attempt, df.schema)
                if paths[0].startswith(awkward_dir)
                else df
            )

        return parquet

    query = all_queries()[name]
    expected = query(spark, awkward_dir).toArrow()
    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            reader_cls, "parquet", inject_task_failure(reader_cls.parquet)
        )
    assert_table_equal(query(spark, awkward_dir), expected)
    assert (tmp_path / "failed").exists()
