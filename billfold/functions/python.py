"""Run Python functions as Arrow UDFs, for codecs and service calls that have no built-in Spark expression.

Spark evaluates a Python UDF on every row, even inside a ``when``. To skip rows, set the argument to
null instead: nulls are neither copied to Python nor passed to the function.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

# Maximum JVM array length, which limits the size of a string or binary value in Spark.
MAX_VALUE_BYTES = 2**31 - 16


def try_call(
    func: Callable[[Any], Any],
    input_col: Column,
    result_type: DataType,
    *,
    threads: int = 1,
    repeatable: bool = True,
    fatal: tuple[type[Exception], ...] = (),
) -> Column:
    """Apply a function to each non-null value, returning a struct of ``result`` and ``error_message``.

    Exceptions are captured per row, except ``fatal`` ones, which fail the task. String and binary inputs are
    deduplicated within each Arrow batch. ``threads`` runs network-bound calls concurrently. ``repeatable=False`` marks
    the UDF nondeterministic, so the optimizer does not duplicate calls that cost money or may return different results.
    """
    output_schema = (
        StructType().add("result", result_type).add("error_message", StringType())
    )
    arrow_type = to_arrow_type(output_schema)

    def process_value(value: Any) -> tuple[Any, str | None]:
        try:
            return func(value), None
        except fatal:
            raise
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    def process_batch(values: pa.Array) -> pa.Array:
        inputs, indices = _plan_calls(values)
        if threads > 1:
            with ThreadPoolExecutor(threads) as pool:
                results = list(pool.map(process_value, inputs))
        else:
            results = [process_value(value) for value in inputs]
        return _to_arrow(results, arrow_type).take(indices)

    udf = arrow_udf(process_batch, output_schema)
    return (udf if repeatable else udf.asNondeterministic())(input_col)


def _plan_calls(values: pa.Array) -> tuple[list[Any], pa.Array]:
    """Return the non-null inputs (deduplicated unless they are structs) and each row's index into them."""
    if pa.types.is_struct(values.type):
        is_null = values.is_null().to_numpy(zero_copy_only=False)
        return values.drop_null().to_pylist(), pa.array(
            np.cumsum(~is_null) - 1, mask=is_null
        )
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_pylist(), encoded.indices


def _to_arrow(
    results: list[tuple[Any, str | None]], arrow_type: pa.DataType
) -> pa.Array:
    """Convert results to an Arrow array, recording type mismatches as row-level errors."""
    try:
        return pa.array(results, arrow_type)
    except (TypeError, ValueError) as error:
        if len(results) == 1:
            return pa.array(
                [(None, f"unfit result: {type(error).__name__}")], arrow_type
            )
        return pa.concat_arrays([_to_arrow([result], arrow_type) for result in results])
