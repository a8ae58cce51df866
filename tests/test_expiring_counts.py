"""Tests that expiring counts slice a micro-batch without rescanning it, using synthetic records."""

from __future__ import annotations

import pytest

from opslens.functions.clock import MINUTE
from opslens.operators.running import MIN_SLICE_ROWS
from opslens.sources.topics import FolderSource
from opslens.streaming.job import StreamingJob
from opslens.streaming.state import stream_expiring_counts
from tests.support import add_parquet_file, at, collect_sorted

RECORDS_SCHEMA = "record_id bigint, arrived_at timestamp_ntz, key string"
LARGE_ROW_COUNT = 10 * MIN_SLICE_ROWS


@pytest.fixture
def feed(spark, tmp_path, settings):
    """Provide a function that runs a micro-batch, prints its plan and returns per-record counts and state."""

    def run_batch(records: list[tuple]) -> tuple[list[tuple], list[tuple]]:
        source = FolderSource(
            add_parquet_file(tmp_path / "in", RECORDS_SCHEMA, records)
        )
        counts = []

        def collect_counts(batch_df, _):
            batch_df.explain()
            counts.extend(collect_sorted(batch_df.select("record_id", "running_count")))

        with StreamingJob(spark, settings) as job:
            state = stream_expiring_counts(
                job,
                job.read(source, RECORDS_SCHEMA),
                "counts",
                collect_counts,
                key="key",
                time_to_live=MINUTE,
            )
        return counts, collect_sorted(state.read())

    return run_batch


def test_hot_key_with_small_buckets_is_not_sliced(feed, capsys):
    for ids in (range(LARGE_ROW_COUNT), range(LARGE_ROW_COUNT, 2 * LARGE_ROW_COUNT)):
        counts, _ = feed([(n, at(n), "busy") for n in ids])
        assert counts == [(n, n + 1) for n in ids]
        assert "Join" not in capsys.readouterr().out


def test_skewed_bucket_is_sliced_using_cached_boundaries(spark, feed, capsys):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    feed([(0, at(59), "hot")])
    counts, state = feed([(n, at(60), "hot") for n in range(1, LARGE_ROW_COUNT)])
    assert counts == [(n, n + 1) for n in range(1, LARGE_ROW_COUNT)]
    assert state == [("hot", at(60), LARGE_ROW_COUNT)]
    assert capsys.readouterr().out.count("InMemoryTableScan [_cut_key") == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_null_keys_and_duplicate_records_are_counted(feed):
    filler_records = [(n, at(0), str(n)) for n in range(10, LARGE_ROW_COUNT)]
    edge_cases = [
        (1, at(0), None),
        (1, at(0), None),
        (2, at(1), ""),
        (3, at(61), None),
        (4, None, ""),
    ]
    counts, state = feed(edge_cases + filler_records)
    assert counts[: len(edge_cases)] == [(1, 1), (1, 2), (2, 2), (3, 1), (4, 1)]
    assert state == [(None, at(61), 1)]
    assert feed([(5, at(120.999999), None)]) == ([(5, 2)], [(None, at(120.999999), 2)])


def test_records_with_null_timestamps_are_counted_and_leave_no_state(feed):
    assert feed([]) == ([], [])
    assert feed([(1, None, "a"), (2, None, "a")]) == ([(1, 1), (2, 2)], [])
