"""Tests for retention and compaction of the stored log, using synthetic records."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from opslens.jobs import readers
from opslens.jobs.readers import maintain_log, store_log, stored_log
from opslens.plans.logs import reader_group_lag, resume_from_group_offsets
from opslens.sinks.parts import PartTable
from opslens.sources.schemas import API_RECORDS, OFFSET_COMMITS
from opslens.sources.topics import FolderSource
from opslens.storage import Location
from tests.support import add_parquet_file, api_source, at, create_df, collect_sorted

SECONDS_PER_DAY = 86_400


@pytest.fixture
def land(spark, tmp_path, settings):
    """Return a helper that ingests one record per character, arriving at ``position`` seconds."""

    def ingest_lines(lines: str, first_position: int):
        return store_log(
            spark, api_source(tmp_path, list(lines), first_position), settings
        )

    return ingest_lines


def read_concatenated_lines(table) -> str:
    return "".join(line for (line,) in collect_sorted(table.read().select("line")))


def test_only_affected_parts_are_rewritten_and_expired_records_are_not_reingested(
    spark, settings, land
):
    for lines, first_position in (
        ("abcd", 0),
        ("e", SECONDS_PER_DAY),
        ("f", SECONDS_PER_DAY + 1),
        ("g", 2 * SECONDS_PER_DAY),
    ):
        table = land(lines, first_position)
    unaffected_part = table.parts()[-1]
    history = [
        (1, "fast", 0, SECONDS_PER_DAY, at(0)),
        (2, "slow", 0, 3, at(0)),
        (3, "slow", 0, 2, at(0)),
    ]
    commits = create_df(spark, OFFSET_COMMITS, history)

    maintained_parts = maintain_log(
        spark, settings.output, commits, at(9 * SECONDS_PER_DAY)
    ).parts()
    assert read_concatenated_lines(table) == "cdefg"
    assert len(maintained_parts) == 3 and unaffected_part in maintained_parts
    assert (
        maintain_log(spark, settings.output, commits, at(9 * SECONDS_PER_DAY)).parts()
        == maintained_parts
    )
    assert read_concatenated_lines(land("h", 3 * SECONDS_PER_DAY)) == "cdefgh"


@pytest.mark.parametrize(
    ("history", "left"), [([], "cd"), ([(1, "other", 5, 9, at(0))], "abcd")]
)
def test_records_expire_by_age_alone_only_without_consumer_groups(
    spark, settings, land, history, left
):
    land("abcd", 0)
    commits = create_df(spark, OFFSET_COMMITS, history)
    assert (
        read_concatenated_lines(maintain_log(spark, settings.output, commits, at(2)))
        == left
    )


def test_full_day_compaction_reads_each_part_once(spark, settings, land, monkeypatch):
    land("ab", 0)
    ingested_parts = land("cd", 2).parts()
    original_read_parts = PartTable.read_parts
    scanned_parts = []

    def spy_read_parts(table, parts):
        scanned_parts.extend(parts)
        return original_read_parts(table, parts)

    monkeypatch.setattr(PartTable, "read_parts", spy_read_parts)
    table = maintain_log(
        spark, settings.output, create_df(spark, OFFSET_COMMITS, []), at(1)
    )
    assert scanned_parts == ingested_parts
    assert read_concatenated_lines(table) == "bcd"


@pytest.mark.parametrize(("cutoff", "left"), [(0, "abcdefgh"), (1, "bcdefgh")])
def test_large_part_is_rewritten_only_if_its_day_has_expired_records(
    spark, settings, land, monkeypatch, cutoff, left
):
    for lines, first_position in (("abcdef", 0), ("g", 6), ("h", 7)):
        table = land(lines, first_position)
    large_part = table.parts()[0]
    monkeypatch.setattr(
        readers, "SMALL_FILE_BYTES", (table.folder / large_part.folder).size()[1]
    )
    table = maintain_log(
        spark, settings.output, create_df(spark, OFFSET_COMMITS, []), at(cutoff)
    )
    assert read_concatenated_lines(table) == left
    assert (large_part in table.parts()) == ("a" in left)


def test_offset_commits_are_read_once(spark, settings, land):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(group):
        read_count.add(1)
        return group

    land("abcd", 0)
    history = [(1, "fast", 0, 3, at(0)), (2, "slow", 0, 2, at(0))]
    commits = create_df(spark, OFFSET_COMMITS, history)
    commits = commits.withColumn("consumer_group", count_reads("consumer_group"))
    assert (
        read_concatenated_lines(maintain_log(spark, settings.output, commits, at(9)))
        == "cd"
    )
    assert read_count.value == len(history)


@pytest.mark.parametrize(
    ("odd_commit", "left"),
    [
        ((1, "ops", 0, 2, at(0)), "cdde"),
        ((2, None, 0, 1, at(0)), "bcdde"),
        ((2, None, 7, 1, at(0)), "aabcdde"),
        ((2, "ops", None, 9, at(0)), "cdde"),
        ((2, "other", None, 9, at(0)), "aabcdde"),
        ((2, "other", 0, None, at(0)), "cdde"),
    ],
)
def test_retention_handles_nulls_and_duplicates_in_records_and_commits(
    spark, tmp_path, settings, odd_commit, left
):
    shard_positions = {
        "a": (0, 0),
        "b": (0, 1),
        "c": (0, 2),
        "d": (None, 0),
        "e": (0, None),
    }
    for lines in ("abcd", "ade"):
        records = [
            (ord(line), *shard_positions[line], None, at(0), line) for line in lines
        ]
        store_log(
            spark,
            FolderSource(add_parquet_file(tmp_path / "in", API_RECORDS, records)),
            settings,
        )
    commits = create_df(spark, OFFSET_COMMITS, [(1, "ops", 0, 2, at(0)), odd_commit])
    assert (
        read_concatenated_lines(maintain_log(spark, settings.output, commits, at(9)))
        == left
    )


def test_interrupted_maintenance_does_not_lose_or_duplicate_records(
    spark, settings, land, monkeypatch
):
    def crash(*_):
        raise OSError("crash")

    land("abcd", 0)
    monkeypatch.setattr(Location, "publish_text", crash)
    with pytest.raises(OSError, match="crash"):
        maintain_log(
            spark, settings.output, create_df(spark, OFFSET_COMMITS, []), at(2)
        )
    assert read_concatenated_lines(stored_log(spark, settings.output)) == "abcd"


def test_consumer_group_lag_matches_record_count_on_resume(spark, sample_dir, capsys):
    lag = reader_group_lag(spark, sample_dir)
    lag.explain()
    assert "Window" not in capsys.readouterr().out
    unread_count = sum(
        row.unread_count for row in lag.collect() if row.consumer_group == "monitor"
    )
    assert unread_count == resume_from_group_offsets(spark, sample_dir).count()
