"""Derive columns from a text column with Arrow UDFs, processing the text in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.sources.files import arrow_schema

# Maps an array of non-null texts to one result column per schema field.
Kernel = Callable[[pa.Array], Sequence]

SLICE_BYTES = 1 << 19


def annotate(
    df: DataFrame,
    text_col: str,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names. Each task creates its own kernel.

    Only ``text_col`` is serialized to the Python workers, and no shuffle is needed.
    """
    fields = list(arrow_schema(schema))

    def to_struct_array(results: Sequence) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    to_struct_array(kernel(chunk))
                    for chunk in iter_slices(texts, slice_bytes)
                ]
            )
            pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so it is evaluated only once, even if a later filter uses its output.
    return df.drop(*(field.name for field in fields)).select(
        "*", F.inline(F.array(apply_kernel(sanitize_text(text_col))))
    )


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sanitize_text(text_col: str) -> Column:
    """Make text safe for Python by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield texts[start:end]
