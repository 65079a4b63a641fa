"""Small synthetic corpora for tests."""

import random

import duckdb
import pyarrow as pa

from billfold.session import overridden

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": ["th", "e", "ing", "an", "re", "wh", "ou", "st", "ly", "ed"],
    "de": ["sch", "ei", "ung", "keit", "ver", "ü", "tz", "en", "ach", "pf"],
    "es": ["ción", "do", "ña", "que", "os", "ll", "ra", "ue", "co", "í"],
}


def generate_words(seed, word_count, lang="en"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def generate_text(seed, word_count, lang="en"):
    return " ".join(generate_words(seed, word_count, lang))


def apply_random_edits(text, seed, edit_count):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), edit_count):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def make_document_rows(texts):
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def create_dataframe(spark, rows, schema=DOCUMENT_SCHEMA):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def force_many_partitions(spark, num_partitions=24):
    """Override the session config so a small table is shuffled and split into Arrow batches like a large one."""
    return overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )


# Covers nulls in every column, empty and very long texts, duplicate rows, and duplicate IDs with different texts.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "12 + 30 = 42", None, "web"),
    (5, "Two WORDS", "en", "web"),
    (6, "two\nwords", "en", "books"),
    (7, generate_text(7, 120), "en", "web"),
    (7, generate_text(7, 120), "en", "web"),
    (8, generate_text(8, 120, "de"), "de", "books"),
    (8, generate_text(9, 120, "de"), "de", "books"),
    (9, apply_random_edits(generate_text(9, 120, "de"), 0, 1), None, "books"),
    (None, generate_text(10, 120, "es"), "es", "web"),
    (None, generate_text(7, 120), "en", "web"),
    (None, None, None, None),
    (-5, generate_text(11, 250_000), "en", "web"),
    (2**62, "É é \U0001f600\x00 " * 90, "es", "news"),
]


def collect_tuples(df, *columns):
    return [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def run_sql_on_table(table, view_name, statement):
    with duckdb.connect() as connection:
        return connection.register(view_name, table).sql(statement).to_arrow_table()
