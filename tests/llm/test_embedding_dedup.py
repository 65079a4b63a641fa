import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from billfold.llm.embedding_dedup import EmbeddingDedupConfig, cluster_similar_vectors
from billfold.llm.queries import SIMILAR_EMBEDDINGS_SQL, similar_embeddings
from tests.helpers import assert_table_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    create_dataframe,
    force_many_partitions,
    run_sql_on_table,
    collect_tuples,
)

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def test_matches_sql_on_sample_with_injected_near_duplicates(
    spark, sample_dir, tmp_path
):
    rows, rng = pq.read_table(
        f"{sample_dir}/embeddings.parquet"
    ).to_pylist(), np.random.default_rng(0)
    rows += [
        row
        | {
            "vec_id": 1000 + index,
            "embedding": row["embedding"] + rng.normal(0, 0.045, 64),
        }
        for index, row in enumerate(rows[:40] * 4)
    ]
    table = pa.Table.from_pylist(rows, EMBEDDING_SCHEMA)
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql_on_table(table, "embeddings", SIMILAR_EMBEDDINGS_SQL)
    assert 50 < expected["kept"].to_pylist().count(False) < 160
    assert_table_equal(similar_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("dimensions, cosine", [(3, 0.995), (8, 0.85)])
def test_counts_each_pair_exactly_once_across_cells_and_tiles(
    spark, dimensions, cosine
):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(900, dimensions)).astype(np.float32)
    vectors[600:750] = vectors[0]
    vectors[750:] = vectors[1] + rng.normal(0, 0.01, (150, dimensions))
    labels = rng.integers(2, size=900)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= cosine)
        & np.equal.outer(labels, labels)
        & ~np.eye(900, dtype=bool)
    )
    cluster_ids = brute_force.label_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )

    config = EmbeddingDedupConfig(cosine, cell_rows=25, block_rows=40)
    with force_many_partitions(spark, 8):
        df = create_dataframe(spark, zip(range(900), vectors, labels), EMBEDDING_SCHEMA)
        actual = sorted(
            collect_tuples(cluster_similar_vectors(df, config, col("label")))
        )
    assert actual == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            cluster_ids[vec_id],
            cluster_ids[vec_id] == vec_id,
        )
        for vec_id in range(900)
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 0),
        (23, [1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (None, [1.0, 0.0], 0),
        (30, [3e38, 0.0], 0),
        (31, [1e-44, -0.0], 0),
        (31, [1e-44, 0.0], 0),
    ]
    result_df = cluster_similar_vectors(
        create_dataframe(spark, rows, EMBEDDING_SCHEMA),
        EmbeddingDedupConfig(0.93),
        col("label"),
    )
    assert Counter(collect_tuples(result_df)) == Counter(
        [*singletons, (30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_empty_input_and_column_name_collisions(spark, count):
    df = create_dataframe(
        spark, [(vec_id, [1.0], 0) for vec_id in range(count)], EMBEDDING_SCHEMA
    )
    colliding_df = df.withColumns(
        dict.fromkeys(["id", "vector", "space", "kept", "n_links", "_salt"], lit("x"))
    )
    result_df = cluster_similar_vectors(colliding_df, EmbeddingDedupConfig(0.9))
    assert (
        sorted(collect_tuples(result_df)) == [(0, 1, 0, True), (1, 1, 0, False)][:count]
    )
