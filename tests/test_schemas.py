"""Schema inference and evolution. The replies are made up for the tests."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from billfold.operators.inference import infer_field_types
from billfold.operators.replies import RESULT_COLUMN, with_result
from billfold.operators.schemas import JsonSchema, column_names
from billfold.queries.replies import infer_json_schema, info_parse_declared, json_parse
from billfold.sources.tables import SCHEMAS, read_table
from billfold.sources.versioned import VersionedTable
from billfold.streaming.evolution import EvolvingTable
from tests import brute_force
from tests.helpers import (
    append_rows,
    assert_table_equal,
    collect_by_key,
    make_reply_row,
    collect_rows,
)

JSON_KEY_STRATEGY = st.sampled_from(
    ["a", "A", "", "1", "x y", '":', "{a},{a}", '"",""', "\\", "`"]
)
JSON_SCALAR_STRATEGY = st.sampled_from(
    [None, True, 0, -12, 1.0, 1e300, 2**63 - 1, 2**63, "", "7", 'a": [1, "\\']
)
JSON_VALUE_STRATEGY = st.recursive(
    JSON_SCALAR_STRATEGY,
    lambda children: st.lists(children).map(lambda items: items * 2)
    | st.dictionaries(JSON_KEY_STRATEGY, children),
)


def make_replies_df(spark, **results):
    return spark.createDataFrame(
        [make_reply_row(*entry) for entry in results.items()],
        SCHEMAS["extractor_replies"],
    )


def test_infers_narrowest_common_type(spark):
    replies_df = make_replies_df(
        spark,
        a={"n": 1, "i": 1, "mixed": {"hidden": 1}, "e": [], "k": 1, "a.b": {"`": True}},
        b={"n": 1.0, "i": None, "mixed": [1], "K": "x", "m": [[1], None]},
        broken='{"i": "text"',
    )
    assert dict(infer_field_types(replies_df).collect()) == {
        "n": "double",
        "i": "bigint",
        "mixed": "string",
        "e": "array",
        "e[]": "null",
        "k": "bigint",
        "K": "string",
        "`a.b`": "struct",
        "`a.b`.````": "boolean",
        "m": "array",
        "m[]": "array",
        "m[][]": "bigint",
    }


def test_resolves_column_name_collisions():
    assert column_names(["Path", "a", "A", "info_path", "path", ""], ["path"]) == [
        "Path_2",
        "a",
        "A_2",
        "info_path",
        "info_path_2",
        "info_",
    ]


def test_existing_rows_remain_readable_after_schema_evolution(spark, tmp_path):
    batches = [
        {"unusable": "[]"},
        {
            "a": {
                "n": 1,
                "late": None,
                "shape": {"x": [1]},
                "k": {"v": 1},
                "none": {},
                "a b.`": 1,
                "": 1,
            }
        },
        {
            "b": {
                "n": 2.5,
                "late": [{"y": True}],
                "shape": "text",
                "K": 2,
                "k": {"V": 3},
                "_typed": 4,
            }
        },
    ]
    for batch in batches:
        table = EvolvingTable(spark, str(tmp_path), ["content_hash"])
        table.add(make_replies_df(spark, **batch))
    for _ in range(2):
        cells = collect_rows(table.cells().filter("is_filled"))
        assert {
            (cell["content_hash"], cell["column_name"]): json.loads(cell["value_json"])
            for cell in cells
        } == {
            ("a", "n"): 1.0,
            ("a", "shape"): '{"x":[1]}',
            ("a", "k_2"): {"v_2": 1},
            ("a", "none"): {},
            ("a", "a b.`"): 1,
            ("a", "info_"): 1,
            ("b", "n"): 2.5,
            ("b", "late"): [{"y": True}],
            ("b", "shape"): "text",
            ("b", "K"): 2,
            ("b", "k_2"): {"V": 3},
            ("b", "_typed"): 4,
        }
        assert table.read().count() == 3
        assert collect_by_key(table.filled_fields(), "field_path")["k.V"] == (
            "bigint",
            1,
        )
        table.compact()


def test_saved_schema_parses_same_as_inferred_schema(spark, data_dir, tmp_path):
    infer_json_schema(spark, data_dir, str(tmp_path))
    schema = JsonSchema.of(
        VersionedTable(spark, str(tmp_path)).read(), ["content_hash"]
    )
    parsed_df = schema.apply(
        with_result(read_table(spark, data_dir, "extractor_replies")),
        col(RESULT_COLUMN),
    )
    assert_table_equal(parsed_df, json_parse(spark, data_dir).toArrow())
    currencies = {
        row["content_hash"]: (row["currency"],)
        for row in brute_force.run_sql_part(data_dir, "invoices")
    }
    assert (
        collect_by_key(parsed_df.select("content_hash", "totals.currency")).items()
        >= currencies.items()
    )


def test_decimal_type_preserves_precision(spark, tmp_path):
    replies = [
        make_reply_row("a", '{"total": 90071992547409.93}'),
        make_reply_row("b", '{"total": 2}'),
    ]
    append_rows(tmp_path, "extractor_replies", replies)
    assert collect_by_key(json_parse(spark, tmp_path, DecimalType(38, 6))) == {
        "a": (Decimal("90071992547409.93"),),
        "b": (2,),
    }


def test_stores_wide_reply_as_struct_or_map(spark, tmp_path):
    serials = {f"s{i}": i for i in range(10_001)}
    replies_df = make_replies_df(spark, narrow={"total": 1}, wide={"serials": serials})
    for map_paths, type_name, last_value in (
        ([], "struct", 10_000),
        (["serials"], "map", "10000"),
    ):
        table = EvolvingTable(
            spark, f"{tmp_path}/{type_name}", ["content_hash"], map_paths
        )
        table.add(replies_df.coalesce(1))
        assert table.schema().columns() == {"serials": type_name, "total": "bigint"}
        actual = collect_by_key(
            table.read().select("content_hash", "total", "serials.s10000")
        )
        assert actual == {"narrow": (1, None), "wide": (None, last_value)}


def infer_expected_types(values, path=""):
    """Return the expected types of a field path and its nested fields, given the values at that path."""
    values = [value for value in values if value is not None]
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
        str: "string",
    }
    observed_types = {
        "double" if value == 2**63 else type_names[type(value)] for value in values
    } or {"null"}
    common_type = (
        "double"
        if observed_types == {"bigint", "double"}
        else "string" if len(observed_types) > 1 else observed_types.pop()
    )
    field_types = {path: common_type} if path else {}
    if common_type == "array":
        field_types |= infer_expected_types(sum(values, []), f"{path}[]")
    for key in set().union(*values) if common_type == "struct" else ():
        segment = key if key.isalnum() else f"`{key.replace('`', '``')}`"
        field_types |= infer_expected_types(
            [value.get(key) for value in values],
            f"{path}.{segment}" if path else segment,
        )
    return field_types


def test_nesting_beyond_max_depth_is_preserved_as_json(spark):
    deeply_nested = json.loads('{"k":' * 400 + "1" + "}" * 400)
    parsed_df = JsonSchema(infer_expected_types([deeply_nested])).apply(
        with_result(make_replies_df(spark, a=deeply_nested)), col(RESULT_COLUMN)
    )
    (remaining_json,) = parsed_df.select(".".join("k" * 100)).first()
    assert remaining_json == '{"k":' * 300 + "1" + "}" * 300


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(JSON_VALUE_STRATEGY, min_size=25, max_size=25))
def test_inference_matches_reference_implementation(spark, values):
    deeply_nested = json.loads("[" * 20 + '{"k": 1}' + "]" * 20)
    results = {
        f"r{i}": {f"r{i}": value, "all": value}
        for i, value in enumerate([*values, deeply_nested])
    }
    assert dict(
        infer_field_types(make_replies_df(spark, **results)).collect()
    ) == infer_expected_types(results.values())


def test_registered_table_tracks_schema_changes_and_rejects_name_conflicts(
    spark, tmp_path
):
    table = EvolvingTable(spark, f"{tmp_path}/mine [1]/table", ["content_hash"])
    table.register("evolving")
    for batch in ({"a": {"n": 1}}, {"b": {"n": 1.5, "${late}": True}}):
        table.add(make_replies_df(spark, **batch))
    assert collect_by_key(spark.newSession().table("evolving")) == {
        "a": (None, 1.0),
        "b": (True, 1.5),
    }

    other_table = EvolvingTable(spark, f"{tmp_path}/theirs/table", ["content_hash"])
    other_table.add(make_replies_df(spark, c={"n": 3}))
    with pytest.raises(ValueError, match="another table"):
        other_table.register("evolving")


def test_declared_schema_retains_all_replies(spark, data_dir):
    parsed_df = info_parse_declared(spark, data_dir)
    assert collect_by_key(
        parsed_df.select(
            "content_hash", "usable", "invoice.invoiceNumber", "totals.total"
        )
    ) == {
        row["content_hash"]: (row["usable"], row["number"], row["total"])
        for row in brute_force.run_sql_part(data_dir, "typed_replies")
        if row["request_id"] is None
    }
