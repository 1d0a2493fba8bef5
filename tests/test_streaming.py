"""Stream jobs survive stops and out-of-order arrival: after every file has
landed, the result equals the batch result however the files were cut."""

from __future__ import annotations

import os
import pathlib

from oracle import assert_matches_sql
from pyspark.sql import functions as F

from cytocohort.operators import deliveries as D
from cytocohort.plans import reference_sql
from cytocohort.sources.bucket_store import BucketStore
from cytocohort.streaming import delivery_streams as S

LATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM count_deliveries)
SELECT project, CAST(date_trunc('month', received_at) AS DATE) AS received_month,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch(received_at) - epoch(collected_at) > 2592000) AS BIGINT) AS late_rows,
       CAST(max(floor((epoch(received_at) - epoch(collected_at)) / 86400)) AS BIGINT) AS max_lag_days
FROM d GROUP BY ALL
"""


def _land(spark, folder, landing, later_half: bool):
    rows = spark.read.parquet(os.path.join(folder, "count_deliveries.parquet"))
    cut = F.lit("2025-01-01 00:00:00").cast("timestamp")
    part = rows.filter(F.col("received_at") >= cut) if later_half else rows.filter(F.col("received_at") < cut)
    part.repartition(6).write.mode("append").parquet(landing)


def test_restart_after_partial_landing(spark, small, scratch):
    landing = scratch + "/landing"
    state = scratch + "/state"
    # later arrivals land first, then the job stops
    _land(spark, small, landing, later_half=True)
    S.ingested_counts(spark, landing, state).count()
    S.late_rows(spark, landing, state).count()
    # the earlier arrivals land; the jobs restart from their checkpoints
    _land(spark, small, landing, later_half=False)
    assert_matches_sql(S.ingested_counts(spark, landing, state), small, reference_sql("ingest_deliveries"))
    assert_matches_sql(S.late_rows(spark, landing, state), small, LATE_SQL)
    # a rerun with nothing new changes nothing
    assert_matches_sql(S.late_rows(spark, landing, state), small, LATE_SQL)


def test_copies_landing_in_later_files_count_once(spark, small, scratch):
    landing = scratch + "/landing"
    state = scratch + "/state"
    _land(spark, small, landing, later_half=False)
    _land(spark, small, landing, later_half=True)
    first = sorted(map(tuple, S.quality_counters(spark, landing, state).collect()))
    # the same deliveries land again in new files
    _land(spark, small, landing, later_half=True)
    again = sorted(map(tuple, S.quality_counters(spark, landing, state).collect()))
    assert again == first
    assert_matches_sql(S.ingested_counts(spark, landing, state), small, reference_sql("ingest_deliveries"))


def test_stream_quarantine_holds_each_invalid_delivery_once(spark, small, scratch):
    from oracle import duck_rows

    landing = scratch + "/landing"
    state = scratch + "/state"
    _land(spark, small, landing, later_half=False)
    _land(spark, small, landing, later_half=True)
    S.ingested_counts(spark, landing, state).count()
    got = S.quarantined_rows(spark, state)
    _, rows = duck_rows(small, """
        SELECT count(DISTINCT delivery_id) FROM count_deliveries
        WHERE project IS NULL OR subject IS NULL OR sample IS NULL OR sample_type IS NULL
           OR coalesce(b_cell < 0 OR cd8_t_cell < 0 OR cd4_t_cell < 0 OR nk_cell < 0 OR monocyte < 0, false)
           OR (response IS NOT NULL AND response NOT IN ('yes', 'no'))""")
    assert got.count() == rows[0][0]
    assert got.filter("size(rules) = 0").count() == 0


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_stored_tables_equal_one_load_of_all_rows(spark, tiny, scratch):
    landing, state = scratch + "/landing", scratch + "/state"
    _land(spark, tiny, landing, later_half=True)
    S.ingest_stream(spark, landing, state)
    _land(spark, tiny, landing, later_half=False)
    stored = S.ingest_stream(spark, landing, state, bytes_per_trigger=1)  # one file a batch
    whole = D.delivered_tables(spark.read.parquet(os.path.join(tiny, "count_deliveries.parquet")))
    assert set(stored) == set(whole)
    for name, table in stored.items():
        assert _rows(table) == _rows(whole[name]), name


def test_replayed_batch_changes_nothing(spark, tiny, scratch):
    rows = spark.read.parquet(os.path.join(tiny, "count_deliveries.parquet"))
    write = S.store_writer(scratch)
    write(rows, 0)
    store = BucketStore(spark, scratch + "/tables")
    before = _rows(store.read("counts"))
    write(rows, 0)
    assert store.current_version() == 1
    write(rows, 1)  # the same deliveries again, in a later batch
    assert store.current_version() == 2
    assert _rows(store.read("counts")) == before


def test_batch_of_one_sample_writes_one_bucket_of_each_table(spark, tiny, scratch):
    rows = D.valid_rows(spark.read.parquet(os.path.join(tiny, "count_deliveries.parquet")))
    write = S.store_writer(scratch, 16)
    write(rows, 0)
    store = BucketStore(spark, scratch + "/tables")
    one = rows.where("subject IS NOT NULL").orderBy("sample", "delivery_id").limit(1)
    # made up: a later delivery of that sample, then one for another subject
    later = one.withColumn("received_at", F.lit("2026-01-01").cast("timestamp")).withColumn("b_cell", F.lit(5).cast("long"))
    later = later.withColumn("delivery_id", F.col("delivery_id") + 10**8)
    write(later, 1)
    written = {(f.parent.parent.name, f.parent.name) for f in pathlib.Path(scratch, "tables", "v00000002").rglob("*.parquet")}
    assert sorted(table for table, _ in written) == ["counts", "latest_deliveries", "samples", "subject_deliveries", "subjects"]
    moved = later.withColumn("subject", F.lit("another")).withColumn("delivery_id", F.col("delivery_id") + 10**9)
    write(moved, 2)
    whole = D.delivered_tables(rows.unionByName(later).unionByName(moved))
    for name in ("subjects", "samples", "counts"):
        assert _rows(store.read(name)) == _rows(whole[name]), name
    # an earlier version still reads as it was; what only it reads can be listed
    assert _rows(store.read("counts", version=1)) == _rows(D.delivered_tables(rows)["counts"])
    gone = store.superseded(3)
    assert {r.version for r in gone.collect()} == {1, 2} and all(os.path.isdir(r.path) for r in gone.collect())
    assert store.superseded(1).count() == 0


def test_deliveries_move_once_to_become_stored_winners(spark, tiny, scratch, capsys):
    rows = D.valid_rows(spark.read.parquet(os.path.join(tiny, "count_deliveries.parquet")))
    store = BucketStore(spark, scratch + "/tables", 8)
    winners = D.winning_samples(store.dealt(rows, "sample"), dealt_by=["bucket"])
    winners.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert _rows(winners.drop("bucket")) == _rows(D.winning_samples(rows))


def test_buckets_of_a_new_store_stay_small():
    for gigabytes in (1, 6, 30):
        assert (gigabytes << 30) / S.bucket_count(gigabytes << 30) <= 16 << 20
