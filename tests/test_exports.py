"""Test the exported files, including that they can be read without Spark."""

from __future__ import annotations

import csv
import math
from collections import Counter
from pathlib import Path

import pytest

from shelfscope.operators.star import StarSchema
from shelfscope.plans import exports
from shelfscope.plans.queries import tracking_pack
from shelfscope.plans.tracking_pack import publish_tracking_pack
from shelfscope.reports import queries as reports
from shelfscope.reports.overview import build_flat_history
from shelfscope.reports.sampling import sample_products
from shelfscope.sources.warehouse import read_star
from tests.support import day, rows, sorted_rows


def read_csv_parts(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header shared by all CSV part files and their records in order."""
    headers, records = set(), []
    for part_file in sorted(folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        records += body
    [header] = headers
    return list(header), records


def test_sample_has_full_history_for_ten_percent_of_each_subcategory(
    spark, sample, tmp_path
):
    star = read_star(spark, sample)
    exports.export_sample(star, str(tmp_path))
    extract_df = exports.read_export(spark, str(tmp_path), "sample_extract")
    actual = sorted_rows(extract_df)
    full_history = sorted_rows(
        build_flat_history(star).select(*extract_df.drop("weight").columns)
    )

    sampled_products = {row[0]: row[2:4] for row in actual}
    stratum_sizes = Counter({row[0]: row[2:4] for row in full_history}.values())
    quotas = {stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()}
    assert Counter(sampled_products.values()) == quotas
    weighted_rows = [
        (*row, stratum_sizes[row[2:4]] / quotas[row[2:4]]) for row in full_history
    ]
    assert actual == [row for row in weighted_rows if row[0] in sampled_products]


def test_sample_depends_on_seed_but_not_row_order(spark, awkward):
    star = read_star(spark, awkward)
    repartitioned_star = StarSchema(lambda table: star.table(table).repartition(7))
    baseline = sorted_rows(sample_products(star))
    assert sorted_rows(sample_products(repartitioned_star)) == baseline
    assert sorted_rows(sample_products(star, seed=1)) != baseline


def test_invalid_date_range_writes_nothing_and_empty_range_writes_headers_only(
    spark, awkward, empty, tmp_path
):
    star = read_star(spark, awkward)
    for start_date, end_date in (("2024-02-30", None), (day(2), day(1))):
        with pytest.raises(ValueError):
            publish_tracking_pack(star, str(tmp_path), start_date, end_date)
    assert not list(tmp_path.iterdir())
    pack = publish_tracking_pack(star, str(tmp_path), first=day(999))
    assert all(rows(report) == [] for report in pack.reports.values())
    assert all(read_csv_parts(folder)[0] for folder in tmp_path.iterdir())
    assert rows(tracking_pack(spark, empty)) == []
