import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from billfold.llm.language_id import (
    CHUNK_BYTES,
    Automaton,
    identify_languages,
    phrase_counts,
    train_languages,
)
from billfold.llm.queries import document_languages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    apply_random_edits,
    create_dataframe,
    make_document_rows,
    generate_text,
    collect_tuples,
)

LABELLED_DOCUMENTS = [
    (doc_id, generate_text(100 + doc_id, 60, lang), lang, "web")
    for doc_id, lang in enumerate([*SYLLABLES] * 20)
]


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé", max_size=200),
    st.lists(st.text("abcé", min_size=1), min_size=1),
    st.integers(1, 60),
)
def test_automaton_finds_longest_matches(reference, texts, repeat_count):
    reference, texts = reference.encode(), [
        text.encode() * repeat_count for text in texts
    ]
    assert phrase_counts(texts, [Automaton.of(reference)])[:, 0].tolist() == [
        sum(
            brute_force.factorize_greedily(text[start : start + CHUNK_BYTES], reference)
            for start in range(0, len(text), CHUNK_BYTES)
        )
        for text in texts
    ]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, sample, tmp_path
):
    true_labels = {
        doc_id: lang
        for doc_id, _, lang, _ in sample
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    actual = sorted(collect_tuples(document_languages(spark, sample_dir)))
    predicted = {doc_id: lang for doc_id, is_held_out, lang, _ in actual if is_held_out}
    assert predicted.keys() == true_labels.keys() and len(
        predicted.items() & true_labels.items()
    ) >= 0.99 * len(true_labels)
    assert len(actual) == len(sample) and all(0 <= row[3] <= 1 for row in actual)

    relabelled = [
        (doc_id, text, "xx" if doc_id in true_labels else lang, None)
        for doc_id, text, lang, _ in sample
    ]
    create_dataframe(spark, relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(collect_tuples(document_languages(spark, str(tmp_path)))) == actual


def test_handles_edge_case_documents(spark):
    result_df = identify_languages(
        create_dataframe(spark, EDGE_CASE_DOCUMENTS),
        train_languages(
            create_dataframe(spark, LABELLED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
        ),
    )
    predictions_by_id = {
        doc_id: (lang, score > 0)
        for doc_id, lang, score in collect_tuples(
            result_df, "doc_id", "lang_pred", "score"
        )
    }
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS) and {
        predictions_by_id[doc_id] for doc_id in (1, 2, 3, 4)
    } == {("und", False)}
    assert [predictions_by_id[doc_id] for doc_id in (-5, 7, 9)] == [
        ("en", True),
        ("en", True),
        ("de", True),
    ]


def test_unknown_language_in_same_script_scores_low_despite_near_duplicate_training_data(
    spark,
):
    near_duplicates = [
        (1000 + seed, apply_random_edits(generate_text(0, 60), seed, 1), "en", "web")
        for seed in range(400)
    ]
    model = train_languages(
        create_dataframe(
            spark,
            make_document_rows(generate_text(seed, 60) for seed in range(1, 200))
            + near_duplicates,
        )
    )
    result_df = identify_languages(
        create_dataframe(
            spark,
            make_document_rows(
                [generate_text(-1000, 300), generate_text(-2000, 300, "es")]
            ),
        ),
        model,
    )
    (_, known_score), (_, unknown_score) = sorted(
        collect_tuples(result_df, "doc_id", "score")
    )
    assert known_score > 0.9 and unknown_score < 0.25


def test_prediction_uses_full_text_and_unknown_script_scores_low(spark):
    documents = make_document_rows(
        [
            f"{generate_text(1, 2000, 'de')} {generate_text(2, 6000, 'es')}",
            "Совсем другой язык " * 20,
        ]
    )
    result_df = identify_languages(
        create_dataframe(spark, documents),
        train_languages(create_dataframe(spark, LABELLED_DOCUMENTS)),
    )
    (_, mixed_text_lang, _), (_, _, unknown_script_score) = sorted(
        collect_tuples(result_df, "doc_id", "lang_pred", "score")
    )
    assert mixed_text_lang == "es" and unknown_script_score < 0.05


def test_tie_picks_first_language_alphabetically_with_half_score(spark):
    automaton = Automaton.of(b" same words ")
    result_df = identify_languages(
        create_dataframe(spark, make_document_rows(["Same words"])),
        {"b": automaton, "a": automaton},
    )
    assert collect_tuples(result_df, "lang_pred", "score") == [("a", 0.5)]


def test_predicts_undetermined_without_training_labels(spark):
    unlabelled_df = create_dataframe(spark, LABELLED_DOCUMENTS).withColumn(
        "lang", lit(None).cast("string")
    )
    result_df = identify_languages(unlabelled_df, train_languages(unlabelled_df))
    assert set(collect_tuples(result_df, "lang_pred", "score")) == {("und", 0)}


def test_training_sample_limit_applies_across_all_languages(spark):
    model = train_languages(
        create_dataframe(spark, LABELLED_DOCUMENTS), passage_chars=50, max_passages=6
    )
    assert model.keys() == SYLLABLES.keys()
    # Each language gets two passages, and each character takes at most two bytes.
    assert all(
        2**automaton.bits_per_phrase - 256 < 2 * 50 * 2 for automaton in model.values()
    )
