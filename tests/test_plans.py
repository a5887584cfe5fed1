"""Physical plans: no cartesian products, no Python UDFs, filters reach the scan."""

import contextlib
import io

import pytest

from adresko import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

QUERIES = [
    "stage_addresses",
    "count_by_commune_and_type",
    "average_addresses",
    "top_communes",
    "exact_duplicates",
    "outside_department",
    "postal_mismatches",
    "address_anomalies",
    "rank_duplicates",
    "validate_address_changes",
    "late_changes",
    "functional_dependencies",
    "profile_columns_approx",
    "malformed_csv_lines",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_commune_filter_reaches_the_address_scan(spark, small_dir):
    from adresko.operators import analytics
    from adresko.operators.model import denormalize
    from adresko.sources import store

    flat = denormalize(store.registry(spark, small_dir))
    text = plan_text(analytics.addresses_of_commune(flat, "01002"))
    assert "EqualTo(code_insee,01002)" in text


def test_department_boxes_are_broadcast(spark, small_dir):
    text = plan_text(jobs.outside_department(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
