"""Plan shapes that keep a busy station from landing whole in one task."""

import os
import re

import pytest

from stratocast import jobs
from stratocast.sources import csv

PASS_THROUGH = ("Project", "Filter", "Sort ", "ColumnarToRow", "InputAdapter", "WholeStageCodegen", "Exchange", "AQEShuffleRead")


def _location_only_exchanges(plan: str):
    """For each shuffle keyed on location alone, the first operator below it that is not a pass-through."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(location#\d+, \d+\)", line):
            for below in lines[i + 1 :]:
                op = below.strip().lstrip("+-:* ").strip()
                if not op.startswith(PASS_THROUGH):
                    out.append(op.split("(")[0].split(" [")[0])
                    break
    return out


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    ("name", "scans"),
    [("persistence_mae", 1), ("skill_vs_persistence", 2), ("dropped_repeat_readings", 1), ("reject_reason_counts", 1)],
)
def test_each_table_is_read_once(spark, data_root, name, scans):
    frame = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == scans


def test_scoring_reduces_only_awaited_days(spark, data_root):
    plan = jobs.score_forecasts(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("row_number") < plan.index("LeftSemi")


def test_csv_lines_are_split_once_however_they_are_filtered(spark, tmp_path):
    (tmp_path / "log.csv").write_text(",".join(csv.OBSERVATION_COLUMNS) + "\n")
    good = csv.classify_lines(spark, str(tmp_path)).where("reason is null")
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    # Once for all lines, and once for the few that can be headers.
    assert plan.count("from_csv(") == 2
