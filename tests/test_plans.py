"""Tests for pushdown, schema pruning and shuffle counts in physical plans."""

import re

import pytest

from placeloom.queries import all_queries
from placeloom.sources.records import records
from placeloom.sources.tables import Tables
from tests.comparing import explain_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: explain_plan(all_queries()[name](spark, sample_dir))


def count_plan_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_brand_filter_is_pushed_down_and_json_is_parsed_once(spark, sample_dir):
    plan = explain_plan(
        records(Tables(spark, sample_dir).read("place_lines"), ["dats"])
    )
    assert re.search(r"PushedFilters: .*StringStartsWith\(file_name,dats-\)", plan)
    assert plan.count("parseJson") == 1
    assert count_plan_operators(plan, "Exchange") == 0


def test_report_prunes_unused_nested_fields(plan):
    (schema,) = re.findall("ReadSchema: (.*)", plan("province_distribution"))
    assert "address:struct<postal:string>" in schema
    assert "remarks" not in schema


@pytest.mark.parametrize(
    "name", ["transform_places", "closure_periods", "address_leak_redaction"]
)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert count_plan_operators(plan(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name", ["place_history", "snapshot_diff", "brand_file_discovery"]
)
def test_per_key_queries_shuffle_once(plan, name):
    assert count_plan_operators(plan(name), "Exchange") == 1


@pytest.mark.parametrize("name", ["audit_sample", "top_partners_by_province"])
def test_rank_limits_apply_before_the_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))
