"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from daypart.catalog import discover_queries
from tests.support import get_executed_plan, settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_plan(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_executed_plan(QUERIES[name](spark, sample_dir))

    return get_plan


@pytest.mark.parametrize("name", ["enrich_logs", "ip_range_join", "ip_bucket_join"])
def test_geolocation_is_single_pass_and_python_udf_only_parses_rejected_json(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("NestedLoop|Cartesian|ShuffleQueryStage", plan)
    assert plan.count("parseJson") == 1
    assert len(re.findall(r"RLIKE\(ip_address", plan)) == 1
    assert (
        plan.count("Python")
        == plan.count("_parse_beyond_limits(CASE WHEN ((isnull(_value")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["stage_json_scan", "json_format_strict", "feed_schema_profile", "ingest_status"],
)
def test_staged_files_are_opened_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("parseJson") == 1


def test_point_lookup_filter_is_pushed_down(plan_of):
    pushed_filters = "LessThanOrEqual(start_ip_int,1681917951), GreaterThanOrEqual(end_ip_int,1681917951)"
    assert pushed_filters in plan_of("ip_point_lookup")


def test_stage_prefix_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(file_path,live/)" in plan_of("ingest_status")


@pytest.mark.parametrize(
    "name",
    [
        "audience_geo_rollup",
        "country_hops",
        "daily_active_gamers",
        "gamer_profile",
        "peak_concurrent_sessions",
        "play_sessions",
        "weekly_retention",
    ],
)
def test_reports_scan_their_table_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_top_cities_limit_is_applied_before_shuffle(plan_of):
    assert ", 10, Partial" in plan_of("top_cities_by_time_of_day")


@pytest.mark.parametrize(
    "name",
    ["key_anti_join", "key_match_join", "geo_range_audit", "shared_address_groups"],
)
def test_growing_join_inputs_are_not_broadcast_based_on_size_estimates(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize("name", ["play_sessions", "country_hops"])
def test_ordered_reports_shuffle_once(spark, plan_of, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert plan_of(name).count("Exchange") == 1
