"""Test the CLI end to end, from search responses to exported reports."""

from __future__ import annotations

import json

import pytest

from shelfscope.cli import main
from shelfscope.sources.warehouse import Warehouse
from tests.support import make_timestamp, day, make_observation, product, rows


def test_catalog_setup_ingest_and_export_end_to_end(spark, tables, tmp_path):
    response_body = json.dumps(
        {"products": [{"sku": 7, "name": "Tent", "salePrice": 90}]}
    )
    landing = tables(
        search_responses=[(1, "tent", 200, response_body, make_timestamp(0))],
        ingest_runs=[
            (run_id, make_timestamp(run_id).date(), "feed", make_timestamp(2))
            for run_id in (1, 2, 3)
        ],
        observations=[
            make_observation(n, n, "7", n, price)
            for n, price in enumerate((90, 110, None), 1)
        ],
    )
    landing_arg = f"--landing={landing}"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    output_arg = f"--output={tmp_path}"

    assert main(["catalog", landing_arg, output_arg]) == 0
    assert main(["setup", f"--catalog={tmp_path}/catalog", warehouse_arg]) == 0
    assert main(["ingest", landing_arg, warehouse_arg, "--date=2024-03-02"]) == 0
    assert main(["ingest", landing_arg, warehouse_arg, "--date=2024-03-03"]) == 1
    assert main(["backfill", landing_arg, warehouse_arg, "--dates", "2024-03-01"]) == 0
    assert main(["export", warehouse_arg, output_arg]) == 0

    volatility_df = spark.read.csv(f"{tmp_path}/volatility", header=True)
    assert rows(volatility_df.select("sku", "mean", "volatility_pct")) == [
        ("7", "100.0", "14.1")
    ]


@pytest.mark.parametrize(
    ("command", "folders"),
    [
        ("catch-up", "landing warehouse"),
        ("sample", "warehouse output"),
        ("quarantine", "landing output"),
        ("recover", "landing warehouse"),
        ("refresh", "landing warehouse output"),
        ("update-activity", "warehouse"),
        ("update-volatility", "warehouse output"),
    ],
)
def test_job_succeeds_on_empty_input(spark, empty, tmp_path, command, folders):
    warehouse = Warehouse(spark, empty).clone()
    paths = {"landing": empty, "warehouse": warehouse.location, "output": tmp_path}
    assert (
        main([command, *(f"--{name}={paths[name]}" for name in folders.split())]) == 0
    )


def test_query_prints_or_saves_result(spark, awkward, tmp_path, capsys):
    assert main(["query", "reports.dimension_counts", awkward]) == 0
    assert "dim_product" in capsys.readouterr().out
    assert (
        main(
            ["query", "reports.dimension_counts", awkward, f"--save={tmp_path}/counts"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 3


def test_missing_input_fails_and_invalid_argument_is_usage_error(spark, tmp_path):
    missing_path = f"{tmp_path}/absent"
    assert (
        main(["setup", f"--catalog={missing_path}", f"--warehouse={missing_path}"]) == 1
    )
    assert (
        main(["export", f"--warehouse={missing_path}", f"--output={missing_path}"]) == 1
    )
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "ingest",
                f"--landing={missing_path}",
                f"--warehouse={missing_path}",
                "--date=2024-13-01",
            ]
        )
