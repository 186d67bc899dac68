"""Tests that streaming jobs match the batch result regardless of where they are interrupted."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from evenkeel.settings import overridden
from evenkeel.sources.schemas import ORDER_EVENTS, RETURN_LINES, RETURN_ORDERS
from evenkeel.sources.tables import read_table
from evenkeel.streaming import alerts, closing, events, returns, running
from evenkeel.streaming import sql as expected
from evenkeel.streaming.jobs import CheckpointTargetMismatch, StreamJob
from tests.comparing import assert_same_rows, parametrize_queries, get_file_mtimes
from tests.faults import crash_while_publishing, remove_last_commit


@pytest.fixture
def job(spark, tmp_path):
    source, target, checkpoint = (
        str(tmp_path / name) for name in ("in", "target", "checkpoint")
    )
    return StreamJob(spark, source, target, checkpoint, interval=None, partitions=2)


@pytest.fixture
def order_events(spark, awkward):
    return read_table(spark, awkward.folder, "order_stream")


def append_to_source(job, df):
    df.coalesce(1).write.parquet(job.source, mode="append")


def run_with_restarts(job, start_query, chunks):
    """Restart the job for each chunk, simulating a crash between write and checkpoint commit."""
    for index, chunk_df in enumerate(chunks):
        if index:
            remove_last_commit(job.checkpoint)
        append_to_source(job, chunk_df)
        start_query(job).awaitTermination()


def split_in_half(df):
    """Split a DataFrame in two by row hash, ignoring drop and batch boundaries."""
    is_even = F.hash(*df.columns) % 2 == 0
    return [df.filter(is_even), df.filter(~is_even)]


@parametrize_queries(
    (running.stream_key_totals, expected.OUTLET_TOTALS),
    (running.stream_district_totals, expected.DISTRICT_TOTALS),
    (running.stream_rollup_upsert, expected.BATCH_ROLLUP),
    (closing.stream_closed_daily_totals, expected.CLOSED_DAILY_TOTALS),
    (alerts.stream_skew_alerts, expected.SKEW_AFTER_EACH_DROP),
    (events.stream_distinct_events, expected.DISTINCT_EVENTS),
    (returns.stream_return_totals, expected.DAILY_RETURN_TOTALS),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "start, sql",
    [
        (running.start_key_totals, expected.OUTLET_TOTALS),
        (alerts.start_skew_alerts, expected.SKEW_AFTER_EACH_DROP),
    ],
    ids=["totals", "alerts"],
)
def test_published_reports_survive_restart(awkward, job, order_events, start, sql):
    run_with_restarts(job, start, split_in_half(order_events))
    awkward.assert_matches(job.spark.read.parquet(job.target), sql)


def test_totals_remain_single_parquet_file_across_runs(spark, job):
    event_df = spark.createDataFrame([(1, "web", 2.0, None, 1)], ORDER_EVENTS)
    run_with_restarts(job, running.start_key_totals, [event_df] * 6)
    assert_same_rows(pq.read_table(job.target), [("web", 12.0)])
    assert len(get_file_mtimes(Path(job.target), "*.parquet")) == 1


def test_alerts_evict_closed_drops_from_state_without_rewriting_output(spark, job):
    for drop_no in (1, 2, 3, 4):
        append_to_source(
            job, spark.createDataFrame([(1, "web", 2.0, None, drop_no)], ORDER_EVENTS)
        )
        closed_mtimes = get_file_mtimes(Path(job.target), "part-0000[12].parquet")
        alerts.start_skew_alerts(job, open_drops=1).awaitTermination()
    alerts_df = spark.read.parquet(job.target)
    assert_same_rows(alerts_df, [(n, n, 1, "web", n, 1.0, "OK") for n in range(1, 5)])
    assert closed_mtimes.items() < get_file_mtimes(Path(job.target)).items()
    assert spark.read.parquet(f"{job.checkpoint}/outlet-counts-*").count() == 4


def test_district_totals_survive_restart(spark, awkward, job, order_events):
    lookup_df = read_table(spark, awkward.folder, "key_lookup")
    chunks = split_in_half(order_events)
    run_with_restarts(
        job, lambda job: running.start_district_totals(job, lookup_df), chunks
    )
    awkward.assert_matches(job.spark.read.parquet(job.target), expected.DISTRICT_TOTALS)


def test_rollup_survives_restart(spark, awkward, job):
    batches_df = read_table(spark, awkward.folder, "order_batches")
    run_with_restarts(job, running.start_rollup_upsert, split_in_half(batches_df))
    awkward.assert_matches(running.get_rollup_table(job).read(), expected.BATCH_ROLLUP)


def test_redelivered_events_are_deduplicated_after_restart(
    spark, awkward, job, order_events
):
    run_with_restarts(
        job, events.start_distinct_events, [*split_in_half(order_events), order_events]
    )
    awkward.assert_matches(
        events.read_distinct_events(spark, job.target), expected.DISTINCT_EVENTS
    )


def test_closed_daily_totals_are_unaffected_by_downtime_backlog(
    spark, awkward, job, order_events
):
    job = replace(job, files_per_trigger=1)
    mtimes_per_run = []
    for pending_drops in ([1, 2, 3], [7, 8]):
        for drop_no in pending_drops:
            append_to_source(job, order_events.filter(col("drop_no") == drop_no))
        closing.start_closed_daily_totals(job).awaitTermination()
        remove_last_commit(job.checkpoint)
        mtimes_per_run.append(get_file_mtimes(Path(job.target), "*.parquet"))
    closed_days_df = closing.read_closed_days(spark, job.target)
    awkward.assert_matches(closed_days_df, expected.CLOSED_DAILY_TOTALS)
    assert mtimes_per_run[0].items() < mtimes_per_run[1].items()


def test_daily_window_does_not_close_early_at_session_dst_start(spark, job):
    event_times = [
        datetime(2025, 3, 7, 12),
        datetime(2025, 3, 8, 12),
        datetime(2025, 3, 9, 0, 30),
    ]
    append_to_source(
        job,
        spark.createDataFrame(
            [(1, "web", 1.0, ts, 1) for ts in event_times], ORDER_EVENTS
        ),
    )
    with overridden(spark, {"spark.sql.session.timeZone": "America/Havana"}):
        closing.start_closed_daily_totals(job).awaitTermination()
    closed_days_df = closing.read_closed_days(spark, job.target)
    assert_same_rows(closed_days_df, [(date(2025, 3, 7), "web", 1.0, 1)])


def test_micro_batch_is_replayed_after_write_failure(awkward, job, order_events):
    for chunk_df in split_in_half(order_events):
        append_to_source(job, chunk_df)
    job = replace(job, files_per_trigger=1)
    with crash_while_publishing(file=4), pytest.raises(StreamingQueryException):
        running.start_key_totals(job).awaitTermination()
    assert not job.spark.read.parquet(job.target).isEmpty()
    running.start_key_totals(job).awaitTermination()
    awkward.assert_matches(job.spark.read.parquet(job.target), expected.OUTLET_TOTALS)


def test_running_job_picks_up_new_files(awkward, job, order_events):
    assert StreamJob.interval == "10 seconds"
    Path(job.source).mkdir()
    query = running.start_key_totals(replace(job, interval="100 milliseconds"))
    try:
        for chunk_df in split_in_half(order_events):
            append_to_source(job, chunk_df)
            query.processAllAvailable()
        assert query.isActive
        awkward.assert_matches(
            job.spark.read.parquet(job.target), expected.OUTLET_TOTALS
        )
    finally:
        query.stop()


def test_mismatched_target_and_checkpoint_are_rejected(spark, awkward, job, tmp_path):
    first_df, second_df = split_in_half(
        read_table(spark, awkward.folder, "order_batches")
    )
    append_to_source(job, first_df)
    running.start_rollup_upsert(job).awaitTermination()
    append_to_source(job, second_df)
    with pytest.raises(CheckpointTargetMismatch):
        running.start_rollup_upsert(replace(job, checkpoint=f"{tmp_path}/new"))
    with pytest.raises(StreamingQueryException, match="was not written from"):
        running.start_rollup_upsert(
            replace(job, target=f"{tmp_path}/new")
        ).awaitTermination()


def test_late_header_reassigns_return_lines_across_restarts(spark, job, tmp_path):
    header_job = replace(job, source=str(tmp_path / "headers"))

    def run_and_read_totals(lines, headers):
        rows = [
            (line_id, units, "P1", header_id, *[None] * 5)
            for line_id, units, header_id in lines
        ]
        append_to_source(job, spark.createDataFrame(rows, RETURN_LINES))
        append_to_source(header_job, spark.createDataFrame(headers, RETURN_ORDERS))
        returns.start_return_totals(job, header_job.source).awaitTermination()
        remove_last_commit(job.checkpoint)
        assert len(get_file_mtimes(Path(job.target), "*.parquet")) == 1
        return pq.read_table(job.target)

    first_totals = run_and_read_totals(
        [("a", 2, 7), ("b", 3, 7), ("c", None, None)], [(None, 1, "1/1/25")]
    )
    assert_same_rows(first_totals, [(False, None, 3, 5)])
    second_totals = run_and_read_totals(
        [("a", 2, 7)], [(7, 1, "9/2/25"), (7, 1, "9/2/25"), (8, 2, "1/1/25")]
    )
    assert_same_rows(
        second_totals, [(False, None, 1, None), (True, date(2025, 2, 9), 2, 5)]
    )
    third_totals = run_and_read_totals([("d", -1, 7)], [(7, 1, " 03/02/2025")])
    assert_same_rows(
        third_totals, [(False, None, 1, None), (True, date(2025, 2, 3), 3, 4)]
    )


def test_return_lines_are_deduplicated_before_state_store(spark, job, tmp_path):
    header_job = replace(job, source=str(tmp_path / "headers"))
    append_to_source(
        job,
        spark.createDataFrame([("a", 2, "P1", 7, *[None] * 5)] * 5000, RETURN_LINES),
    )
    append_to_source(
        header_job, spark.createDataFrame([(7, 1, "31/2/25")], RETURN_ORDERS)
    )
    query = returns.start_return_totals(job, header_job.source)
    query.awaitTermination()
    state_operators = [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]
    [dedupe_operator] = [op for op in state_operators if op.operatorName == "dedupe"]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert_same_rows(pq.read_table(job.target), [(True, None, 1, 2)])
