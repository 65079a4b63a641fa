"""Tests for held-out accuracy and label leakage. Documents built in this module are synthetic."""

import re
from collections import Counter, defaultdict

from billfold.functions.trees import parts_of_lines
from billfold.learning.classifier import FeatureClassifier
from billfold.learning.fields import FieldModel
from billfold.learning.layouts import cluster_layouts
from billfold.operators.documents import extract_layout_texts
from billfold.queries import models
from billfold.sources.tables import read_table
from tests import awkward, brute_force
from tests.helpers import (
    append_rows,
    assert_table_equal,
    make_timestamp,
    collect_by_key,
    load,
    collect_rows,
    sha256_hex,
)


def held_out(content_hash):
    return content_hash is not None and content_hash[0] in "0123"


def share(matches):
    return sum(matches) / len(matches)


def test_file_type_classifier_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    files = load(sample_dir, "volume_files")
    labels = load(sample_dir, "type_labels")
    hashes = {file["path"]: sha256_hex(file["content"] or None) for file in files}
    predictions = collect_by_key(models.file_type_classifier(spark, sample_dir))
    assert predictions.keys() == set(hashes.values()) - {None}
    held_out_labels = [row for row in labels if held_out(hashes[row["path"]])]
    assert (
        share(
            [
                predictions[hashes[row["path"]]] == (True, row["mime_type"])
                for row in held_out_labels
            ]
        )
        > 0.93
    )

    renamed_files = [
        (f"{file['path']}.bin", make_timestamp(), file["length"], file["content"])
        for file in files
    ]
    append_rows(tmp_path, "volume_files", renamed_files)
    append_rows(
        tmp_path,
        "type_labels",
        [
            (
                f"{row['path']}.bin",
                "wrong" if held_out(hashes[row["path"]]) else row["mime_type"],
            )
            for row in labels
        ],
    )
    assert collect_by_key(models.file_type_classifier(spark, tmp_path)) == predictions


def test_element_type_classifier_is_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = models.element_type_classifier(spark, sample_dir).toArrow()
    elements = brute_force.run_sql_part(sample_dir, "elements")
    expected_types = {
        (row["content_hash"], row["position"]): row["element_type"] for row in elements
    }
    held_out_rows = [row for row in predictions.to_pylist() if row["held_out"]]
    assert (
        share(
            [
                row["predicted_type"]
                == expected_types[row["content_hash"], row["position"]]
                for row in held_out_rows
            ]
        )
        > 0.95
    )

    replies = [tuple(row.values()) for row in load(sample_dir, "parser_replies")]
    append_rows(
        tmp_path,
        "parser_replies",
        [
            (
                key,
                replied_at,
                (
                    re.sub(r'"type":"\w+"', '"type":"wrong"', text)
                    if text and held_out(key)
                    else text
                ),
            )
            for key, replied_at, text in replies
        ],
    )
    assert_table_equal(models.element_type_classifier(spark, tmp_path), predictions)


def test_field_extractor_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = models.field_extractor_learned(spark, sample_dir).toArrow()
    values = {
        (row["content_hash"], row["field_name"]): row["predicted_value"]
        for row in predictions.to_pylist()
    }
    assert len(values) == 4 * sum(
        bool(row["text"]) for row in brute_force.run_sql_part(sample_dir, "layouts")
    )
    latest_labels = brute_force.run_sql_part(sample_dir, "current_labels")
    labels = {
        (row["content_hash"], row["field_name"]): row["field_value"]
        for row in latest_labels
    }
    assert (
        share(
            [
                values[key] == labels[key]
                for key in labels.keys() & values.keys()
                if held_out(key[0])
            ]
        )
        > 0.9
    )

    append_rows(
        tmp_path,
        "parser_replies",
        [tuple(row.values()) for row in load(sample_dir, "parser_replies")],
    )
    training_labels = [
        row
        for row in load(sample_dir, "field_labels")
        if not held_out(row["content_hash"])
    ]
    append_rows(
        tmp_path, "field_labels", [tuple(row.values()) for row in training_labels]
    )
    assert_table_equal(models.field_extractor_learned(spark, tmp_path), predictions)


def test_scoring_does_not_shuffle_features_and_matches_non_broadcast_join(
    spark, sample_dir, tmp_path, capsys
):
    predictions_df = models.field_extractor_learned(spark, sample_dir, str(tmp_path))
    predictions_df.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("cue#" in columns for columns in shuffle_inputs)

    texts_df = extract_layout_texts(
        read_table(spark, sample_dir, "parser_replies")
    ).filter("text != ''")
    non_broadcast_df = FieldModel(spark, str(tmp_path)).predict(
        texts_df, broadcast_bytes=0
    )
    assert_table_equal(non_broadcast_df, predictions_df.drop("held_out").toArrow())


def test_field_captions_and_formats_are_learned_not_hardcoded(spark, tmp_path):
    expected, layouts = {}, []
    for day in range(1, 29):
        key = sha256_hex(bytes([day]))
        text = (
            f"Facture:F{day}\nÉmise le {day:02}/03/2025\nÉchéance 01/01/2026\n"
            f"Hors taxe 9,00\nNet à payer\n1.2{day:02},50"
        )
        layouts.append((key, make_timestamp(), awkward.tree({"content": text})))
        fields = {
            "invoice_number": f"F{day}",
            "invoice_date": f"2025-03-{day:02}",
            "purchase_order": None,
            "total": f"12{day:02}.50",
        }
        expected |= {(key, name): value for name, value in fields.items()}
    append_rows(tmp_path, "parser_replies", layouts)
    labels = [
        (index, *key, value, make_timestamp())
        for index, (key, value) in enumerate(expected.items())
    ]
    append_rows(tmp_path, "field_labels", labels)
    predictions = collect_rows(models.field_extractor_learned(spark, tmp_path))
    assert any(row["held_out"] for row in predictions)
    assert {
        (row["content_hash"], row["field_name"]): row["predicted_value"]
        for row in predictions
    } == expected


def test_predictions_are_null_until_retrained_with_labels(spark, tmp_path):
    append_rows(tmp_path, "volume_files", awkward.FILES)
    for labels, expected in (
        ([], None),
        ([(path, "any/type") for path in awkward.CONTENTS], "any/type"),
    ):
        append_rows(tmp_path, "type_labels", labels)
        predictions_df = models.file_type_classifier(
            spark, tmp_path, f"{tmp_path}/model"
        )
        assert {row["predicted_type"] for row in collect_rows(predictions_df)} == {
            expected
        }


def test_clustering_recovers_templates_despite_optional_and_misread_lines(spark):
    templates = {
        "plain": [
            "Number:",
            "Date:",
            "Seller:",
            "Buyer:",
            "Terms:",
            "Net:",
            "Tax:",
            "Total:",
        ],
        "terse": [
            "Ref",
            "Dated",
            "Pay by",
            "Goods total",
            "Duty",
            "Carriage",
            "Tax:",
            "Total:",
        ],
    }
    documents = [("blank 1", None), ("blank 2", "no values here")]
    for name, captions in templates.items():
        for number in range(30):
            lines = [*captions, *["Order:"] * (number % 3 == 0)]
            lines[number % 8] = "Misread" * (number > 24) + lines[number % 8]
            documents.append(
                (
                    f"{name} {number}",
                    "\n".join(f"{caption} X{number}" for caption in lines),
                )
            )
    counts_by_cluster = defaultdict(Counter)
    texts_df = spark.createDataFrame(documents, "content_hash string, text string")
    for row in collect_rows(
        cluster_layouts(
            texts_df.select(
                "content_hash", parts_of_lines(texts_df.text)[0].alias("parsed")
            )
        )
    ):
        counts_by_cluster[row["cluster_id"], row["cluster_size"]][
            row["content_hash"].split()[0]
        ] += 1
    assert sorted(
        (size, *counts.items()) for (_, size), counts in counts_by_cluster.items()
    ) == [
        (2, ("blank", 2)),
        (30, ("plain", 30)),
        (30, ("terse", 30)),
    ]


def test_documents_without_field_captions_are_clustered_by_layout(spark, tmp_path):
    def make_document(*elements):
        return awkward.tree(
            *(
                {"type": element_type, "content": content}
                for element_type, content in elements
            )
        )

    documents = {
        "letter 1": make_document(
            ("title", "Reminder 1"), ("text", "Please pay"), ("page_footer", "Thanks")
        ),
        "letter 2": make_document(
            ("title", "Reminder 2"), ("text", "Pay now"), ("page_footer", "Regards")
        ),
        "list": make_document(("figure", None), ("table", "<table></table>")),
        "dated": make_document(
            ("text", "Total: 1\nTax: 2"),
            ("text", "Springfield 12345"),
            ("text", "Dated 31.12.2025"),
        ),
        "broken": "{",
    }
    append_rows(
        tmp_path,
        "parser_replies",
        [(name, make_timestamp(), parsed) for name, parsed in documents.items()],
    )
    actual = collect_by_key(
        models.layout_clusters(spark, tmp_path).drop("cluster_id", "similarity")
    )
    letter_cluster = (
        2,
        ["text > page_footer", "title = Reminder", "title > text"],
        [],
        None,
    )
    assert actual == {
        "letter 1": letter_cluster,
        "letter 2": letter_cluster,
        "list": (1, ["figure > table"], [], None),
        "dated": (
            1,
            ["Dated", "Tax:", "Total:", "text > text"],
            ["Total:", "Dated"],
            "99.99.9999",
        ),
        "broken": (1, [], [], None),
    }


def test_element_classifier_skips_elements_without_text_and_predicts_only_trained_types(
    spark, tmp_path
):
    training_elements = [
        {"type": "title", "content": "Invoice"},
        {"type": "table", "content": "<table></table>"},
    ]
    edge_cases = [
        {"type": "secret", "content": "Bill"},
        None,
        {"content": 3},
        {"content": ""},
        {"content": "<table>"},
    ]
    elements = {
        "a": training_elements,
        "b": [*training_elements, {"content": "untyped"}],
        "0": edge_cases,
    }
    layouts = {key: awkward.tree(*entries) for key, entries in elements.items()} | {
        "1": "{"
    }
    append_rows(
        tmp_path,
        "parser_replies",
        [(key, make_timestamp(), parsed) for key, parsed in layouts.items()],
    )
    predictions_df = models.element_type_classifier(spark, tmp_path)
    assert predictions_df.count() == 7
    held_out_types = collect_by_key(
        predictions_df.filter("held_out").select("position", "predicted_type"),
        "position",
    )
    assert held_out_types == {1: ("title",), 5: ("table",)}


def test_largest_layout_clusters_cover_most_documents(spark, sample_dir):
    clusters = collect_by_key(
        models.layout_clusters(spark, sample_dir).select("content_hash", "cluster_id")
    )
    assert clusters.keys() == {
        row["content_hash"] for row in load(sample_dir, "parser_replies")
    }
    sizes = [size for _, size in Counter(clusters.values()).most_common(8)]
    assert sum(sizes) > 0.95 * len(clusters) and sizes[0] < 0.6 * len(clusters)


def test_classifier_supports_high_cardinality_labels(spark, tmp_path):
    training_df = spark.range(1500).selectExpr(
        "array('a' || id, 'b' || id) AS features", "string(id) AS label"
    )
    classifier = FeatureClassifier(spark, str(tmp_path))
    classifier.train(training_df, width=1 << 11)
    assert (
        classifier.predict(training_df, "predicted").filter("predicted = label").count()
        > 1490
    )
