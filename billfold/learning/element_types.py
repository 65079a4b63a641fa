"""Text block type classification, trained on past responses from the layout model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    col,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring,
)

from billfold.functions.trees import tree_elements
from billfold.functions.variants import string_at
from billfold.learning.classifier import (
    FeatureClassifier,
    feature,
    is_held_out,
    log2_bucket,
)
from billfold.operators.columns import explode_with_position
from billfold.session import cut_lineage


def train_element_types(classifier: FeatureClassifier, trees_df: DataFrame) -> None:
    """Train on text blocks with a known type, excluding holdout documents."""
    examples_df = (
        _extract_block_features(trees_df.filter(~is_held_out()))
        .select("features", "label")
        .dropna(subset="label")
    )
    classifier.train(cut_lineage(examples_df))


def predict_element_types(
    classifier: FeatureClassifier, trees_df: DataFrame
) -> DataFrame:
    """Return a ``predicted_type`` for every element with text, based only on its content and position."""
    return classifier.predict(
        _extract_block_features(trees_df).drop("label"), "predicted_type"
    )


def _extract_block_features(trees_df: DataFrame) -> DataFrame:
    documents_df = trees_df.select(
        "content_hash", tree_elements(col("parsed")).alias("elements")
    )
    with_count_df = documents_df.withColumn("count", array_size("elements"))
    blocks_df = explode_with_position(
        with_count_df, col("elements"), "position", "element"
    ).withColumn("content", string_at(col("element"), "$.content"))
    return blocks_df.filter(col("content") != "").select(
        "content_hash",
        "position",
        string_at(col("element"), "$.type").alias("label"),
        _features(col("content"), col("position"), col("count")).alias("features"),
    )


def _features(content: Column, position: Column, element_count: Column) -> Column:
    base_features = array(
        feature("from_top", least(position, lit(10))),
        feature("from_bottom", least(element_count - position, lit(10))),
        feature("length", log2_bucket(length(content))),
        feature("lines", log2_bucket(regexp_count(content, lit("\n")))),
        feature("first_word", lower(regexp_extract(content, r"\p{L}+", 0))),
        feature("first_sign", regexp_extract(content, r"\A\p{Punct}?", 0)),
        feature("last_sign", regexp_replace(substring(content, -1, 1), r"\p{L}", "a")),
        feature("has_digit", content.rlike(r"\d")),
    )
    return array_union(base_features, regexp_extract_all(content, lit(r"\p{Punct}"), 0))
