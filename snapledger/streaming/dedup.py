"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def dedup_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each ID, however late its duplicates arrive. IDs must not be null.

    Streaming deduplication has no map-side aggregation, so millions of duplicates of one row would
    overload a single task. Each Arrow batch is therefore deduplicated before the shuffle, in a
    function that is nested so executors do not need to import the package.
    """

    def dedup_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(dedup_arrow_batches, df.schema).dropDuplicates([id_column])
