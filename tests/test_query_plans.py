"""Test the physical plan properties that determine whether a query scales."""

from __future__ import annotations

import re

import pytest

from shelfscope import execution
from shelfscope.registry import discover_queries
from shelfscope.schemas import FACTS
from shelfscope.sources.tables import read_table
from tests.support import assert_same_rows, configured, large_table_plans, sorted_rows

QUERIES = discover_queries()
FULL_PATH_CONFIG = {"spark.sql.maxMetadataStringLength": "999"}


@pytest.fixture
def plan(spark, awkward):
    """Return a function that gets a query's physical plan as if no table could be broadcast."""

    def explain(name: str) -> str:
        with large_table_plans(spark), configured(spark, FULL_PATH_CONFIG):
            return (
                QUERIES[name](spark, awkward)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return explain


@pytest.mark.parametrize(
    "name", [n for n in QUERIES if n.startswith(("reports.", "audits."))]
)
def test_plan_has_no_python_udfs_cross_joins_or_table_broadcasts(plan, name):
    plan_text = plan(name)
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan_text)
    assert all(
        "_key_hash" in join for join in re.findall("BroadcastHashJoin.*", plan_text)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("reports.stockout_by_brand", "product_id:bigint,in_stock:boolean"),
        ("reports.promo_by_category", "product_id:bigint,on_sale:boolean"),
        ("reports.price_volatility", "product_id:bigint,price:decimal(10,2)"),
    ],
)
def test_reports_prune_unused_fact_columns(plan, name, columns):
    read_schemas = re.findall(
        "fact_price_history.*ReadSchema: struct<(.*)>", plan(name)
    )
    assert set(read_schemas) == {columns}


@pytest.mark.parametrize(
    "name",
    [
        "reports.first_and_last_prices",
        "reports.price_guardrails",
        "reports.price_movers",
        "reports.promo_spells",
        "reports.rolling_volatility",
        "audits.price_outliers",
        "models.price_regime_shifts",
    ],
)
def test_facts_and_products_are_shuffled_once_each(plan, name):
    assert len(re.findall("Exchange hashpartitioning", plan(name))) == 2


def test_promo_claims_sorts_price_history_once(plan):
    assert (
        len(re.findall(r"Sort \[product_id[^\]]*, ", plan("reports.promo_claims"))) == 1
    )


@pytest.mark.parametrize("name", ["reports.promo_claims", "reports.rolling_volatility"])
def test_trailing_window_partition_count_scales_with_input_size(
    spark, awkward, plan, monkeypatch, name
):
    expected = sorted_rows(QUERIES[name](spark, awkward))
    size_bytes = execution.estimate_size_bytes(read_table(spark, awkward, FACTS))
    target_partitions = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        execution, "STORED_BYTES_PER_SORT", size_bytes // target_partitions
    )
    partition_counts = re.findall(
        r"hashpartitioning\(product_id#\w+, (\d+)\)", plan(name)
    )
    assert max(map(int, partition_counts)) >= target_partitions
    assert_same_rows(sorted_rows(QUERIES[name](spark, awkward)), expected)


def test_repartition_for_window_is_noop_when_size_is_unknown(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "product_id long"
    )
    assert execution.repartition_for_window(df, "product_id") is df


@pytest.mark.parametrize("name", ["operators.dearest_hits", "reports.weekly_movers"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize("name", ["sources.generic_readings", "operators.hit_listings"])
def test_json_body_is_parsed_once(plan, name):
    assert plan(name).count("from_json") == 1
