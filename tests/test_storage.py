"""Tests that intermediate data is deleted as soon as it is no longer needed and other data is kept."""

from __future__ import annotations

from pathlib import Path

from opslens.storage import SHARED_FOLDER_SETTING, materialize_and_clean_up, materialize
from tests.support import collect_sorted


def test_materialize_and_clean_up_deletes_only_its_intermediate_directories(spark):
    def list_materialized_labels() -> list[str]:
        folders = Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("opslens-step_*")
        return sorted(folder.name.split("-")[1] for folder in folders)

    existing_df = materialize(spark.range(5), "step_earlier")

    def build_inner():
        return materialize(existing_df.filter("id > 0"), "step_interim").filter(
            "id > 1"
        )

    def build_outer():
        inner_df = materialize_and_clean_up(build_inner, "step_inner")
        assert list_materialized_labels() == ["step_earlier", "step_inner"]
        return inner_df.filter("id > 2")

    result = materialize_and_clean_up(build_outer, "step_result")
    assert list_materialized_labels() == ["step_earlier", "step_result"]
    assert collect_sorted(result) == [(3,), (4,)] and existing_df.count() == 5
