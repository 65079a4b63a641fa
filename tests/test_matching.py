"""Pairing two streams one to one. The rows are made up for the tests."""

from collections import Counter

from billfold.sources.tables import stream_tables
from billfold.streaming.matching import join_one_to_one
from billfold.streaming.sinks import AppendTable
from tests.helpers import append_rows, make_timestamp


def deliver(spark, folder, left_rows, right_rows):
    """Append (key, text) rows to each side and run the join. Return cumulative output row counts and the query."""
    append_rows(folder, "page_texts", [(key, 1, text) for key, text in left_rows])
    append_rows(
        folder,
        "parser_replies",
        [(key, make_timestamp(), text) for key, text in right_rows],
    )
    left_df, right_df = stream_tables(spark, folder, "page_texts", "parser_replies")
    table = AppendTable(spark, f"{folder}/out")
    query = table.append(
        join_one_to_one(left_df.drop("page_no"), right_df.drop("replied_at"))
    )
    return Counter(map(tuple, table.read().collect())), query


def test_join_sends_no_null_columns_to_python_and_writes_no_state_for_same_batch_match(
    spark, tmp_path, capsys
):
    pairs, query = deliver(spark, tmp_path, [("a", "1")], [("a", "2")])
    assert pairs == {("a", "1", "2"): 1}
    query.explain()
    _, _, udf_input_plan = capsys.readouterr().out.partition(
        "FlatMapGroupsInPandasWithState"
    )
    assert "Union" in udf_input_plan and "null AS" not in udf_input_plan
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert state_metrics["numRowsUpdated"] == state_metrics["numRowsRemoved"] == 0


def test_join_handles_null_keys_duplicates_and_special_characters(spark, tmp_path):
    special_text = 'right:{"a": "\\"}\x00\n\N{GRINNING FACE}'
    left_rows = [
        (None, "x"),
        ("", ""),
        ("null", None),
        ("left:", special_text),
        ("twice", "t"),
        ("twice", "t"),
        ("slow", "first"),
    ]
    right_rows = [
        (None, "x"),
        ("", ""),
        ("null", None),
        ("twice", "t"),
        ("twice", "t"),
        ("early", "first"),
    ]
    expected = Counter([("", "", ""), ("null", None, None), ("twice", "t", "t")])
    assert deliver(spark, tmp_path, left_rows, right_rows)[0] == expected

    left_rows = [("slow", "second"), ("early", "e")]
    right_rows = [
        (None, "x"),
        ("left:", special_text),
        ("twice", "t"),
        ("slow", "s"),
        ("early", "second"),
    ]
    expected += Counter(
        [
            ("left:", special_text, special_text),
            ("slow", "first", "s"),
            ("early", "e", "first"),
        ]
    )
    assert deliver(spark, tmp_path, left_rows, right_rows)[0] == expected
    assert deliver(spark, tmp_path, [], [])[0] == expected
