"""Jobs that train, save and apply models. The ``held_out`` column flags documents excluded from training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billfold.learning.classifier import FeatureClassifier, is_held_out
from billfold.learning.element_types import predict_element_types, train_element_types
from billfold.learning.fields import FieldModel
from billfold.learning.file_types import predict_file_types, train_file_types
from billfold.learning.layouts import cluster_layouts
from billfold.operators.documents import extract_layout_texts, parse_layout_trees
from billfold.session import cut_lineage, new_work_folder
from billfold.sources.tables import read_table, read_tables


def file_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a file type classifier on the bytes of manually labeled files, and classify every distinct content."""
    files, labels = read_tables(spark, data_dir, "volume_files", "type_labels")
    classifier = FeatureClassifier(
        spark, output or new_work_folder(spark, "file-type-model")
    )
    train_file_types(classifier, files, labels)
    predictions = predict_file_types(classifier, files)
    return predictions.select(
        "content_hash", is_held_out().alias("held_out"), "predicted_type"
    )


def element_type_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an element type classifier (title, table, footer, etc.) on layout responses, and classify every text block."""
    trees = parse_layout_trees(read_table(spark, data_dir, "parser_replies"))
    classifier = FeatureClassifier(
        spark, output or new_work_folder(spark, "element-type-model")
    )
    train_element_types(classifier, trees)
    predictions = predict_element_types(classifier, trees)
    return predictions.select(
        "content_hash", "position", is_held_out().alias("held_out"), "predicted_type"
    )


def field_extractor_learned(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Learn the label aliases of key fields from manually entered values, and extract the fields from every document."""
    layouts, labels = read_tables(spark, data_dir, "parser_replies", "field_labels")
    texts = cut_lineage(extract_layout_texts(layouts).filter(col("text") != ""))
    model = FieldModel(spark, output or new_work_folder(spark, "field-model"))
    model.train(texts, labels)
    predictions = model.predict(texts)
    return predictions.select(
        "content_hash", "field_name", is_held_out().alias("held_out"), "predicted_value"
    )


def layout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by layout and wording to find the templates that need their own extraction rules."""
    return cluster_layouts(
        parse_layout_trees(read_table(spark, data_dir, "parser_replies"))
    )
