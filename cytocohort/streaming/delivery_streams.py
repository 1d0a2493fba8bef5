"""Structured Streaming jobs over landed delivery files.

Deliveries land as Parquet files in a folder; each job reads that folder as a
stream (a bounded number of bytes per micro-batch), keeps its progress in a
checkpoint under ``state_dir`` and runs until every landed file is processed
(``availableNow``), so rerunning a job after a stop resumes where it ended.

Counts drop repeated copies of a delivery row by ``dropDuplicates`` on
``delivery_id``, whose keys live in the state store, so a copy arriving in a
later file is still recognised. The stored tables need no such state, as copies
cannot change which delivery wins. No watermark is used: rows received long
after collection must still count, and arrival order is not assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DELIVERY_SCHEMA, POPULATIONS, SAMPLE_ATTRIBUTES, SUBJECT_ATTRIBUTES
from ..functions.calendar import MICROS_PER_DAY, micros_between, utc_date, utc_hour, utc_month, whole_days
from ..operators import deliveries as D
from ..sources.bucket_store import BucketStore
from . import log_sink

LATE_AFTER_MICROS = 30 * MICROS_PER_DAY
BYTES_PER_TRIGGER = 64 << 30


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """path, modificationTime, length of the files of a landing table; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    return files.select("path", "modificationTime", "length")


def landed_rows(spark: SparkSession, landing: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The rows of a landing table as a stream, repeated copies included.

    ``landing`` is a folder of Parquet files or a single file.
    ``bytes_per_trigger`` bounds a micro-batch; it can change between runs.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger)
    parent, _, name = landing.rstrip("/").rpartition("/")
    if not landed_files(spark, landing).where(F.col("path").endswith(f"/{name}")).isEmpty():
        # a stream reads folders: take the file's folder, and this file only
        reader, landing = reader.option("pathGlobFilter", name), parent
    return reader.parquet(landing)


def landing_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The rows of a landing table as a stream, repeated copies dropped."""
    return landed_rows(spark, landing, bytes_per_trigger).dropDuplicates(["delivery_id"])


def run_batches(stream: DataFrame, sink, checkpoint: str, mode: str) -> None:
    """Feed every landed row not processed yet to a ``foreachBatch`` function."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _counter(
    spark: SparkSession, stream: DataFrame, keys: list[Column], aggs: list[Column], state_dir: str, name: str
) -> DataFrame:
    """Run a keyed streaming aggregation and return its current totals."""
    grouped = stream.groupBy(*keys).agg(*aggs)
    path = f"{state_dir}/{name}"
    run_batches(grouped, log_sink.batch_writer(f"{path}/log"), f"{path}/checkpoint", "update")
    key_names, values = grouped.columns[: len(keys)], grouped.columns[len(keys):]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema.fields)
    state = log_sink.compacted(
        spark, path, schema, lambda rows: log_sink.latest_by_key(rows, key_names, values)
    )
    return state.drop("batch_id")


def delivery_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Running rows and distinct samples per project and UTC arrival day."""
    day = utc_date("received_at").alias("received_day")
    rows = _counter(
        spark, landing_stream(spark, landing_dir, bytes_per_trigger), [F.col("project"), day],
        [F.count(F.lit(1)).alias("rows")], state_dir, "rows",
    )
    sample_stream = (
        landing_stream(spark, landing_dir, bytes_per_trigger)
        .filter(F.col("sample").isNotNull())
        .select("project", utc_date("received_at").alias("received_day"), "sample")
        .dropDuplicates(["project", "received_day", "sample"])
    )
    samples = _counter(
        spark, sample_stream, [F.col("project"), F.col("received_day")],
        [F.count(F.lit(1)).alias("samples")], state_dir, "samples",
    )
    on = rows["project"].eqNullSafe(samples["project"]) & (rows["received_day"] == samples["received_day"])
    return rows.join(samples, on, "left").select(
        rows["project"], rows["received_day"], rows["rows"].cast("bigint").alias("rows"),
        F.coalesce(samples["samples"], F.lit(0)).cast("bigint").alias("samples"),
    )


def quality_counters(
    spark: SparkSession, landing_dir: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Running invalid-row counts per UTC arrival hour and rule."""
    negative = F.lit(False)
    for p in POPULATIONS:
        negative = negative | F.coalesce(F.col(p) < 0, F.lit(False))
    rules = F.array(
        F.when(F.col("project").isNull() | F.col("subject").isNull() | F.col("sample").isNull(), F.lit("null_identifier")),
        F.when(F.col("sample_type").isNull(), F.lit("null_sample_type")),
        F.when(negative, F.lit("negative_count")),
        F.when(F.col("response").isNotNull() & ~F.col("response").isin("yes", "no"), F.lit("bad_response")),
    )
    broken = landing_stream(spark, landing_dir, bytes_per_trigger).select(
        utc_hour("received_at").alias("received_hour"),
        F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"),
    )
    out = _counter(
        spark, broken, [F.col("received_hour"), F.col("rule")],
        [F.count(F.lit(1)).alias("violations")], state_dir, "violations",
    )
    return out.select("received_hour", "rule", F.col("violations").cast("bigint").alias("violations"))


def late_rows(
    spark: SparkSession, landing_dir: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Per project and arrival month: rows, rows later than 30 days, largest lag."""
    lag = micros_between("received_at", "collected_at")
    rows = landing_stream(spark, landing_dir, bytes_per_trigger).select(
        "project",
        utc_month("received_at").alias("received_month"),
        (lag > LATE_AFTER_MICROS).cast("int").alias("late"),
        whole_days(lag).alias("lag_days"),
    )
    out = _counter(
        spark, rows, [F.col("project"), F.col("received_month")],
        [F.count(F.lit(1)).alias("rows"), F.sum("late").alias("late_rows"), F.max("lag_days").alias("max_lag_days")],
        state_dir, "late",
    )
    return out.select(
        "project", "received_month", F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"), "max_lag_days",
    )


#: Landed bytes for each bucket of a new store, and the fewest and most buckets.
#: A task sorts the counts of a whole bucket, which take some 20 times its landed bytes.
BUCKET_BYTES = 8 << 20
LEAST_BUCKETS, MOST_BUCKETS = 8, 4096


def bucket_count(landed_bytes: int) -> int:
    """The buckets of a new store for so many landed bytes."""
    return min(max(landed_bytes // BUCKET_BYTES, LEAST_BUCKETS), MOST_BUCKETS)


def store_writer(path: str, buckets: int = LEAST_BUCKETS):
    """A ``foreachBatch`` function that merges each batch into the stored tables.

    The latest valid delivery of each sample, among those stored and those of
    the batch, decides the tables. They lie in hash buckets, and a batch reads and
    writes only the buckets of its samples and of their subjects. These become
    current together as version ``batch_id + 1`` under ``path/tables``; a batch
    whose version is committed already changes nothing when it is replayed.
    Invalid rows are set aside under ``path/quarantine``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        store = BucketStore(batch.sparkSession, f"{path}/tables", buckets)
        stored, version = store.current_version(), batch_id + 1
        if stored is not None and stored >= version:
            return
        log_sink.batch_writer(f"{path}/quarantine/log", D.quarantine)(batch, batch_id)
        valid = D.valid_rows(batch)
        changed = store.touched(valid.where("sample IS NOT NULL"), "sample")
        before = None if stored is None else store.read("latest_deliveries", changed)
        rivals = valid if before is None else before.unionByName(valid.select(*before.columns))
        winners = D.winning_samples(store.dealt(rivals, "sample"), dealt_by=["bucket"])
        winners = store.write(version, "latest_deliveries", winners, "sample")
        # counts are dealt while they are still one row per sample
        counts = D.unpivot_wide(store.dealt(winners.select("sample", *POPULATIONS), "sample"), ["bucket", "sample"])
        written = {
            "latest_deliveries": (winners, changed),
            "samples": (store.write(version, "samples", winners.select("sample", *SAMPLE_ATTRIBUTES), "sample"), changed),
            "counts": (store.write(version, "counts", counts, "sample"), changed),
        }

        # subjects follow from the winning deliveries of all their samples
        columns = ["subject", "sample", *SUBJECT_ATTRIBUTES, "received_at", "delivery_id"]
        if before is None:
            owners, owned = store.touched(winners, "subject"), winners.select(*columns)
        else:
            new = winners.join(before.select("sample", "delivery_id"), ["sample", "delivery_id"], "left_anti")
            old = before.join(winners.select("sample", "delivery_id"), ["sample", "delivery_id"], "left_anti")
            owners = store.touched(new.select("subject").union(old.select("subject")), "subject")
            kept = store.read("subject_deliveries", owners).join(old.select("subject", "sample"), ["subject", "sample"], "left_anti")
            owned = kept.select(*columns).unionByName(new.select(*columns))
        owned = store.write(version, "subject_deliveries", owned, "subject")
        subjects = store.write(version, "subjects", D.subject_versions(owned), "subject")
        written |= {"subject_deliveries": (owned, owners), "subjects": (subjects, owners)}
        store.commit(version, written)

    return write


def ingest_stream(
    spark: SparkSession, landing_dir: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> dict[str, DataFrame]:
    """Merge landed rows into the stored tables, batch by batch, and return these.

    projects, subjects, samples and counts equal those of a load of all landed
    rows at once, however arrivals were cut into batches.
    """
    path = f"{state_dir}/store"
    landed = landed_files(spark, landing_dir).agg(F.sum("length")).first()[0] or 0
    run_batches(landed_rows(spark, landing_dir, bytes_per_trigger), store_writer(path, bucket_count(landed)), f"{path}/checkpoint", "append")
    store = BucketStore(spark, f"{path}/tables")
    if store.current_version() is None:  # nothing has landed yet
        return D.delivered_tables(spark.createDataFrame([], DELIVERY_SCHEMA))
    tables = {name: store.read(name) for name in ("subjects", "samples", "counts")}
    return {"projects": tables["subjects"].select("project").distinct()} | tables


def ingested_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """sample, subject, project, population, count of the streamed store."""
    return D.store_counts_view(ingest_stream(spark, landing_dir, state_dir, bytes_per_trigger))


def cohort_response_counts(
    spark: SparkSession, landing_dir: str, state_dir: str,
    condition: str = "melanoma", treatment: str = "miraclib", sample_type: str = "PBMC",
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Study-cohort subjects per response in the streamed store (null is a group)."""
    tables = ingest_stream(spark, landing_dir, state_dir, bytes_per_trigger)
    typed = tables["samples"].filter(F.col("sample_type") == sample_type).select("subject").distinct()
    cohort = tables["subjects"].filter(
        (F.col("condition") == condition) & (F.col("treatment") == treatment)
    ).join(typed, "subject")
    return cohort.groupBy("response").agg(F.count(F.lit(1)).alias("num_subjects"))


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Invalid landed rows the ingest stream has set aside, one per delivery,
    with the rules each breaks."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DELIVERY_SCHEMA.fields)
    state = log_sink.compacted(
        spark, f"{state_dir}/store/quarantine", f"{schema}, rules array<string>",
        lambda rows: rows.dropDuplicates(["delivery_id"]),
    )
    return state.drop("batch_id")
