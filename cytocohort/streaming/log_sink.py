"""An idempotent micro-batch sink, its compacted snapshots and the views read from it.

Each micro-batch is written under its own ``batch_id`` folder with overwrite,
so a batch that Spark replays after a failure replaces its earlier attempt
instead of adding to it; together with the query checkpoint this gives
exactly-once results without a transactional table format.

Two ways of reading the log:

* :func:`latest_by_key`: for aggregations in update mode, every batch
  emits the new total of each key it changed, so the current value of a key
  is its row from the highest batch id.
* callers that log facts (such as winning deliveries) merge them with an
  order-independent aggregate (latest by arrival), so arrival order and
  replays cannot change the result.

Reading the whole log on every request would grow with the stream's
history. :func:`compacted` therefore keeps committed snapshots: the reduced
rows of an earlier snapshot plus the batches logged after it are reduced
again and published as the next snapshot, so each request reads the current
state and the new batches only. Both reductions are idempotent, so a
snapshot interrupted before its commit is simply recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.warehouse import Warehouse


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if transform is None else transform(batch)
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All logged rows with their ``batch_id``; empty before the first batch."""
    full = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest_by_key(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of each key from its highest batch id (null keys are keys too),
    keeping ``batch_id``."""
    payload = F.struct(*[F.col(v) for v in values], F.col("batch_id"))
    return log.groupBy(*keys).agg(F.max_by(payload, "batch_id").alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in [*values, "batch_id"]]
    )


def compacted(
    spark: SparkSession,
    path: str,
    schema: str,
    reduce: Callable[[DataFrame], DataFrame],
    every: int = 1,
    initial: DataFrame | None = None,
) -> DataFrame:
    """The reduced state of the log under ``path/log`` (with ``batch_id``).

    ``reduce`` maps logged rows (with ``batch_id``) to the state with the same
    columns and must be idempotent: reducing a state together with newer rows
    gives the state of all rows. A new snapshot is published once at least
    ``every`` batches were logged since the last one; otherwise the state is
    reduced on read. ``initial`` seeds the state before the first snapshot.
    """
    snapshots = Warehouse(spark, f"{path}/snapshots")
    version = snapshots.current_version()
    if version is None:
        state = initial if initial is not None else spark.createDataFrame([], f"{schema}, batch_id bigint")
        upto = -1
    else:
        state = snapshots.read("rows", version)
        upto = int(snapshots.read("upto", version).first()["upto"])
    newer = read_log(spark, f"{path}/log", schema).filter(F.col("batch_id") > upto)
    seen = newer.agg(F.max("batch_id"), F.count_distinct("batch_id")).first()
    top, batches = seen[0], seen[1]
    if top is None:
        return state if version is not None or initial is None else reduce(state)
    merged = reduce(state.unionByName(newer))
    if batches < every:
        return merged
    marker = spark.createDataFrame([(int(top),)], "upto bigint")
    new_version = snapshots.publish({"rows": merged, "upto": marker})
    return snapshots.read("rows", new_version)


def next_batch_id(spark: SparkSession, path: str, schema: str) -> int:
    """One more than the highest batch id logged under ``path/log`` and its snapshots."""
    snapshots = Warehouse(spark, f"{path}/snapshots")
    version = snapshots.current_version()
    upto = -1 if version is None else int(snapshots.read("upto", version).first()["upto"])
    top = read_log(spark, f"{path}/log", schema).agg(F.max("batch_id")).first()[0]
    return max(upto, -1 if top is None else int(top)) + 1
