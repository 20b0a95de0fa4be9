"""Arrow UDF helpers for processing text columns with bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Each Spark batch is processed, and its results yielded, in slices of roughly this many bytes of text.
_BYTES_PER_SLICE = 6_000_000

TextFunction = Callable[[Column | str], Column]


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode an Arrow string column, replacing nulls with empty strings."""
    return (text.as_py() or "" for text in texts)


def make_text_udf(
    func_factory: Callable[[], Callable[[str], object]], return_type: str
) -> TextFunction:
    """Create a text UDF. ``func_factory`` runs once per task and returns the function to apply to each text."""
    return make_batched_text_udf(lambda: partial(map, func_factory()), return_type)


def make_batched_text_udf(
    func_factory: Callable[[], Callable[[Iterator[str]], Iterable]], return_type: str
) -> TextFunction:
    """Like ``make_text_udf``, but the function takes a few megabytes of texts and returns results in input order."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_heap()
        func = func_factory()
        for batch in batches:
            for row_slice in iter_text_slices(batch):
                yield pa.array(list(func(iter_texts(batch[row_slice]))), arrow_type)
                # Python workers are reused, and Arrow's allocator would otherwise retain its peak memory.
                pa.default_memory_pool().release_unused()
        _release_heap()

    return F.arrow_udf(process_batches, spark_type)


def _release_heap() -> None:
    """Release freed heap memory to the OS. Otherwise glibc retains it through all later stages of the job."""
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into non-empty row slices of a few megabytes each."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BYTES_PER_SLICE
    )
    starts = np.unique(slice_ids, return_index=True)[1]
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
