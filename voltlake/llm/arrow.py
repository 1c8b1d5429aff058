"""Run a numpy function over the texts of a DataFrame in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.words import text_slices


def map_texts(
    docs: DataFrame,
    work: Callable[[list[pa.Array], np.ndarray, np.ndarray], dict[str, object]],
    schema: str,
    id_columns: tuple[str, ...] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Give ``work`` slices of about a megabyte of text; it returns output columns.

    ``work`` gets the id columns of the slice, the UTF-8 bytes of its texts (NULL
    counts as empty) and the offsets of the texts in them.  Only these columns are
    read, so further columns of the input neither cost nor clash.
    """
    narrow = docs.select(*id_columns, F.col(text_column).cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(id_columns))
            for start, end, data, offsets in text_slices(texts):
                ids = [batch.column(k).slice(start, end - start) for k in range(len(id_columns))]
                out = work(ids, data, offsets)
                columns = {k: v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for k, v in out.items()}
                yield pa.RecordBatch.from_pydict(columns)
        # The worker process lives on for other tasks; it needn't hold this one's memory.
        pa.default_memory_pool().release_unused()

    return narrow.mapInArrow(run, schema)
