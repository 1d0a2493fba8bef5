"""Groups of rows within sorted partitions, for many small groups per task.

Calling a Python function for each group costs about a millisecond. Here a
task reads its sorted rows as a stream and gets each group in turn, holding no
more than one group and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by an integer key without nulls."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table], dict | None], schema: pa.Schema, ddl: str) -> DataFrame:
    """Apply a function to the rows of each key; it returns columns or nothing.

    The results of many groups leave the task together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[pa.RecordBatch] = []
        for group in sorted_groups(batches, key):
            columns = function(group)
            if columns:
                out.append(pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema))
            if sum(b.num_rows for b in out[-1:]) > 10_000 or len(out) >= 1000:
                yield from pa.Table.from_batches(out, schema).combine_chunks().to_batches()
                out = []
        yield from pa.Table.from_batches(out, schema).combine_chunks().to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, ddl)
