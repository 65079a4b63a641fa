from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from billfold.llm import recipe
from billfold.llm.mixing import MixtureConfig, mix_documents
from billfold.llm.queries import source_mixture
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    force_many_partitions,
    collect_tuples,
)

# Each document has ten words, so a source's token count is ten times its document count.
DOCUMENT_COUNTS_BY_DOMAIN = {
    ("en", "large"): 1000,
    ("en", "small"): 10,
    ("de", "one"): 60,
    ("de", "two"): 30,
    ("es", "only"): 500,
}
DOCUMENTS = [
    (doc_id, "word " * 10, *leaf)
    for doc_id, leaf in enumerate(
        leaf
        for leaf in DOCUMENT_COUNTS_BY_DOMAIN
        for _ in range(DOCUMENT_COUNTS_BY_DOMAIN[leaf])
    )
]
MIXTURE = MixtureConfig({"lang": {"en": 2, "de": 1, "es": 1}, "source": {}})


@pytest.mark.parametrize(
    "changes, expected",
    [
        (
            {"tokens": 400},
            {"large": 100, "small": 100, "one": 50, "two": 50, "only": 100},
        ),
        (
            {"tokens": 3200},
            {"large": 1500, "small": 100, "one": 500, "two": 300, "only": 800},
        ),
        (
            {"tokens": 6900},
            {"large": 3900, "small": 100, "one": 600, "two": 300, "only": 2000},
        ),
        (
            {"tokens": 3200, "max_epochs": 3},
            {"large": 1300, "small": 300, "one": 400, "two": 400, "only": 800},
        ),
        (
            {"share": 9.0},
            {"large": 10_000, "small": 100, "one": 600, "two": 300, "only": 5000},
        ),
        (
            {"tokens": 600, "weights": {"lang": {"en": 0}, "source": {"only": 0}}},
            {"one": 300, "two": 300},
        ),
        ({"tokens": 0}, {}),
    ],
    ids=[
        "plenty",
        "siblings-first",
        "then-ancestors",
        "epochs",
        "exhausted",
        "excluded",
        "nothing",
    ],
)
def test_allocates_token_budget_by_source(spark, changes, expected):
    mixed_df = mix_documents(
        create_dataframe(spark, DOCUMENTS), replace(MIXTURE, **changes)
    )
    assert dict(collect_tuples(mixed_df.groupBy("source").sum("n_tokens"))) == expected


def test_larger_budget_selects_superset_regardless_of_partitioning(spark):
    def select_doc_ids(**overrides):
        return set(
            collect_tuples(
                mix_documents(
                    create_dataframe(spark, DOCUMENTS), replace(MIXTURE, **overrides)
                ),
                "doc_id",
            )
        )

    with force_many_partitions(spark):
        larger_budget_ids = select_doc_ids(tokens=1200)
    assert (
        select_doc_ids(tokens=800) < larger_budget_ids
        and not select_doc_ids(tokens=800, seed=1) < larger_budget_ids
    )


def test_sample_corpus_mixture_respects_budgets_and_weights(spark, sample_dir, sample):
    mixed_table = (
        source_mixture(spark, sample_dir)
        .toArrow()
        .sort_by([("epoch", "ascending"), ("epoch_order", "ascending")])
    )
    word_counts = {doc_id: len(text.split()) for doc_id, text, *_ in sample}
    doc_counts = Counter(row[2:] for row in sample)
    rows_by_leaf = defaultdict(list)
    budget_by_domain = Counter()
    for row in mixed_table.to_pylist():
        rows_by_leaf[row["lang"], row["source"]].append(row)
    for leaf, rows in rows_by_leaf.items():
        token_counts = [word_counts[row["doc_id"]] for row in rows]
        assert token_counts == [row["n_tokens"] for row in rows]
        assert sum(token_counts[:-1]) < rows[0]["leaf_budget"] <= sum(token_counts)
        assert [row["epoch"] for row in rows] == [
            i // doc_counts[leaf] for i in range(len(rows))
        ]
        assert (
            len({(row["doc_id"], row["epoch"]) for row in rows})
            == len(rows)
            <= 2 * doc_counts[leaf]
        )
        budget_by_domain[rows[0]["domain"]] += rows[0]["leaf_budget"]
    assert budget_by_domain.total() == round(0.8 * sum(word_counts.values()))
    for domain, weight in recipe.MIXTURE.weights["domain"].items():
        assert budget_by_domain[domain] == pytest.approx(
            weight * budget_by_domain.total(), abs=1
        )


def test_selects_all_edge_case_documents_when_budget_allows(spark):
    full_budget_config = replace(MIXTURE, share=2.0, max_epochs=2)
    actual = collect_tuples(
        mix_documents(
            create_dataframe(spark, EDGE_CASE_DOCUMENTS),
            full_budget_config,
            tokens=lit(1),
        )
    )
    assert Counter(row[:4] for row in actual) == Counter(EDGE_CASE_DOCUMENTS * 2)

    rows_with_counts = [
        (*row, len((row[1] or "").encode().split())) for row in EDGE_CASE_DOCUMENTS
    ]
    leaves_with_tokens = {row[2:4] for row in rows_with_counts if row[4]}
    actual = collect_tuples(
        mix_documents(create_dataframe(spark, EDGE_CASE_DOCUMENTS), full_budget_config)
    )
    assert Counter(row[:5] for row in actual) == Counter(
        row for row in rows_with_counts * 2 if row[2:4] in leaves_with_tokens
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"lang": {"en": -1}})
