"""A one-to-one stream-stream join that tolerates any arrival delay and evicts rows from state once they match.

Spark's built-in stream-stream join evicts a row only when the watermark passes it, so it either keeps unbounded state
or drops late matches.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from billfold.functions.variants import LONG_STRING_OPTIONS

_STATE_SCHEMA = "left string, right string"
_PAIR_COLUMNS = pd.Index(["key", "left", "right"])
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    **LONG_STRING_OPTIONS,
}


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str = "content_hash"
) -> DataFrame:
    """Inner-join two batches or streams on a string ``key`` unique to each row. State holds only unmatched rows."""
    if not left.isStreaming:
        return left.join(right, key)
    schemas = {"left": left.drop(key).schema, "right": right.drop(key).schema}
    matched_df = (
        _serialize_join_side(left, key, "left")
        .union(_serialize_join_side(right, key, "right"))
        .groupBy(key)
        .applyInPandasWithState(
            _join_key_group,
            f"key string, {_STATE_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    parsed_df = matched_df.withColumns(
        {
            side: from_json(side, schema, _LOSSLESS_JSON_OPTIONS)
            for side, schema in schemas.items()
        }
    )
    return parsed_df.select(col("key").alias(key), "left.*", "right.*")


def _serialize_join_side(df: DataFrame, key: str, side: str) -> DataFrame:
    """Serialize rows to a key and ``<side>:<JSON>``. Both sides share a column, as pandas builds each one per key."""
    payload = to_json(struct(*df.drop(key).columns), _LOSSLESS_JSON_OPTIONS)
    return df.where(col(key).isNotNull()).select(
        key, concat(lit(f"{side}:"), payload).alias("_arrival")
    )


def _join_key_group(
    key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a joined row once both sides have arrived. Runs per key, so avoids pandas null checks and schema inference."""
    payloads = dict(zip(("left", "right"), state.get if state.exists else (None, None)))
    for pdf in arrivals:
        for _, tagged_payload in pdf.to_numpy().tolist():
            side, _, payload = tagged_payload.partition(":")
            payloads[side] = payloads[side] or payload
    left, right = payloads.values()
    if left and right:
        if state.exists:
            state.remove()
        yield pd.DataFrame(
            np.array([[*key, left, right]], object), columns=_PAIR_COLUMNS, dtype=object
        )
    else:
        state.update((left, right))
