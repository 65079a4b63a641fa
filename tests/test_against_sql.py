import pytest

from billfold.queries.catalog import all_queries
from billfold.queries.sql import get_statement, list_statement_names
from tests.helpers import assert_table_equal, run_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, get_statement(name))
    assert expected.num_rows
    assert_table_equal(all_queries()[name](spark, data_dir), expected)
