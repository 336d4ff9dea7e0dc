"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import add_file, assert_same_rows, at, line, run_sql, stopping
from tillscope.operators.segments import SegmentModel
from tillscope.plans import streams, streams_sql
from tillscope.sources.state import BatchStore
from tillscope.sources.tables import stream_table, table_path
from tillscope.streaming.customers import current_rfm, track_customers
from tillscope.streaming.online_segments import (
    CENTRE_HISTORY,
    PROFILES,
    track_online_segments,
)
from tillscope.streaming.sales import CLEAN_LINES, QUARANTINE

EXACT_STREAMS = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


@pytest.fixture
def file_by_file(monkeypatch):
    monkeypatch.setattr(
        streams, "stream_table", partial(stream_table, files_per_batch=1)
    )


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, output, file_by_file, name
):
    original_commit = BatchStore.commit

    def commit_then_fail(store, batch, *staged, **metadata):
        original_commit(store, batch, *staged, **metadata)
        return True

    run_stream = partial(getattr(streams, name), spark, odd_dir, output)
    with stopping(BatchStore, "commit", commit_then_fail):
        run_stream()
    with stopping(BatchStore, "commit"):
        run_stream()
    assert BatchStore(spark, output).last_batch == 0
    assert_same_rows(run_stream(), run_sql(odd_dir, getattr(streams_sql, name.upper())))
    assert BatchStore(spark, output).last_batch == 2


def test_each_line_is_accepted_or_quarantined_exactly_once_after_restart(
    spark, tmp_path, output, file_by_file
):
    for lines in (
        [line(1), line(2, customer_id=None)],
        [line(1), line(3, quantity=-1)],
    ):
        data_dir = add_file(tmp_path, "invoice_lines", lines)
    with stopping(BatchStore, "commit", lambda _, batch, *staged: batch == 1):
        streams.stream_clean_daily_totals(spark, data_dir, output)
    streams.stream_clean_daily_totals(spark, data_dir, output)

    store = BatchStore(spark, output)
    assert_same_rows(
        store.read(CLEAN_LINES).select("invoice_no", "total_price"),
        [(1, 1.0), (1, 1.0)],
    )
    assert_same_rows(
        store.read(QUARANTINE).select("invoice_no", "reason"),
        [(2, "no_customer"), (3, "bad_quantity")],
    )


def test_running_stream_updates_output_as_files_arrive(spark, tmp_path, output):
    data_dir = add_file(tmp_path, "invoice_lines", [line(1)])
    query = track_customers(
        stream_table(spark, data_dir, "invoice_lines"),
        output,
        interval="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        staging_dir = add_file(
            tmp_path / "arriving", "invoice_lines", [line(1), line(2)]
        )
        Path(staging_dir, "invoice_lines.parquet/part-000.parquet").rename(
            tmp_path / "invoice_lines.parquet/new.parquet"
        )
        # Call twice: the first call may return based on a file listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        current_rfm(BatchStore(spark, output)).select("frequency", "monetary"),
        [(2, 3.0)],
    )


def test_subsequent_run_ingests_only_new_files(spark, small_dir, tmp_path, output):
    lines = pq.read_table(table_path(small_dir, "invoice_lines"))
    for new_lines in (lines[2500:], lines[:2500]):
        data_dir = add_file(tmp_path, "invoice_lines", new_lines)
        assert_same_rows(
            streams.stream_rfm(spark, data_dir, output),
            run_sql(data_dir, streams_sql.STREAM_RFM),
        )


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_online_centroid_weights_decay_by_half_after_one_half_life(
    spark, tmp_path, output, files_per_batch
):
    add_file(tmp_path, "invoice_lines", [line(1, when="2025-01-01", unit_price=80.0)])
    late_line = line(1, when="2025-01-01", unit_price=20.0, loaded_at=at("2025-04-11"))
    future_dated_line = line(2, when="2205-04-11", loaded_at=at("2025-04-11"))
    add_file(tmp_path, "invoice_lines", [late_line, future_dated_line])
    stream_df = stream_table(spark, str(tmp_path), "invoice_lines", files_per_batch)
    model = SegmentModel((1, 1, 1), [(0, 0, 0), (900, 900, 900)])
    track_online_segments(
        stream_df, output, model, half_life_days=100
    ).awaitTermination()

    store = BatchStore(spark, output)
    assert_same_rows(
        store.read(PROFILES).select("frequency", "monetary"), [(1.5, 51.0)]
    )
    history_df = store.read(CENTRE_HISTORY).select(
        "step", "segment", "customers", "centre_frequency", "centre_monetary"
    )
    empty_segment_rows = [(step, 1, 0, 900.0, 900.0) for step in (1, 2)]
    assert_same_rows(
        history_df, [(1, 0, 1, 1.0, 80.0), (2, 0, 1, 1.25, 65.5), *empty_segment_rows]
    )
