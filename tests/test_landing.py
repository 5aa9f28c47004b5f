"""Tests for ingesting JSON Lines landing files. All lines, including the malformed ones, are synthetic."""

import json

import pytest

from tests.building import RUN_AT, format_iso
from tests.comparing import as_dicts, as_tuples
from threadtone.sources import landing
from threadtone.sources.tables import FEED_SCHEMAS, read_table, table_path


def make_response_line(response_id, **fields):
    return json.dumps(
        {
            "response_id": response_id,
            "run_at": format_iso(RUN_AT),
            "fetched_at": format_iso(RUN_AT),
            **fields,
        }
    )


def write_landing_file(landing_dir, feed, file_name, *lines):
    (landing_dir / feed).mkdir(parents=True, exist_ok=True)
    (landing_dir / feed / file_name).write_text("\n".join(lines) + "\n")


def test_each_sample_line_is_routed_to_exactly_one_table(spark, sample_dir, tmp_path):
    lines = read_table(spark, sample_dir, "landing_lines")
    results = as_dicts(landing.ingest_lines(lines, str(tmp_path), "first"))
    accepted = [result for result in results if result["status"] in ("ok", "failed")]
    for feed in FEED_SCHEMAS:
        expected = sorted(
            (result["response_id"], result["run_at"])
            for result in accepted
            if result["feed"] == feed
        )
        assert (
            as_tuples(read_table(spark, str(tmp_path), feed), "response_id", "run_at")
            == expected
        )
    quarantined = as_tuples(
        spark.read.parquet(table_path(str(tmp_path), "quarantine")),
        "line_id",
        "line_text",
    )
    assert len(quarantined) == len(results) - len(accepted) > 0
    assert set(quarantined) <= set(as_tuples(lines, "line_id", "line_text"))
