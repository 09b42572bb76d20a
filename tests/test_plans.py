"""Tests for physical plan properties that affect cost at scale but are not visible in results."""

from __future__ import annotations

import re

import pytest

from edgeloom.queries.registry import all_queries
from edgeloom.runtime.session import session_settings
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with session_settings(spark, settings):
        yield lambda name: get_physical_plan(
            all_queries()[name].run(spark, str(data_root / "sf0.001"))
        )


@pytest.mark.parametrize(
    ("name", "tables", "shuffles"),
    [
        ("symmetrize_edges", 1, 0),
        ("scan_vertices", 1, 0),
        ("dual_index", 1, 0),
        ("collect_property", 2, 1),
        ("knows_simple_graph", 1, 1),
        ("approx_heavy_targets", 1, 1),
        ("cardinality_violations", 1, 2),
    ],
)
def test_scan_and_shuffle_counts(plan, name, tables, shuffles):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan"),
        len(re.findall(r"\bExchange\b", plan_text)),
    ) == (tables, shuffles)


def test_predicate_pushdown_and_column_pruning(plan):
    assert "GreaterThanOrEqual(line,0)" in plan("drop_header_rows")
    scans = re.findall(r"FileScan.*", plan("forum_activity"))
    assert scans and all(
        "EqualTo(relation," in scan and "_at" not in scan for scan in scans
    )


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("top_degree_vertices"))
