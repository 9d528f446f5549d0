"""Test catalog files, warehouse setup and dimension loads. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import json
from random import Random

import pytest

from shelfscope.functions.parsing import csv_fields
from shelfscope.plans.catalog import build_catalog
from shelfscope.plans.dimensions import (
    load_brands,
    load_catalog,
    load_dates,
    set_up_warehouse,
)
from shelfscope.schemas import (
    BRANDS,
    CATALOG,
    CATALOG_ROWS,
    CATEGORIES,
    DATES,
    FACTS,
    PRODUCTS,
)
from shelfscope.sources import catalog_files
from shelfscope.sources.csv_files import read_csv
from shelfscope.sources.queries import catalog_faults
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse, read_star
from tests.support import amount, make_timestamp, configured, day, rows, sorted_rows

HEADER = ",".join(CATALOG.columns)
DIMENSIONS = (BRANDS, CATEGORIES, PRODUCTS)


def page(seq, *products, term="road bike", status=200) -> tuple:
    return seq, term, status, json.dumps({"products": products}), make_timestamp(0)


def stored(spark, folder, *columns) -> list[tuple]:
    return sorted_rows(read_star(spark, str(folder)).listed_products().select(*columns))


def test_per_term_limit_applies_before_dropping_unpriced_and_duplicate_hits(
    spark, tables, tmp_path
):
    landing = tables(
        search_responses=[
            page(
                1,
                {"salePrice": 99},
                {"sku": 1, "salePrice": 5},
                {"sku": 2, "salePrice": 4},
            ),
            page(
                2, {"sku": "1", "salePrice": 7}, {"sku": 3, "salePrice": 0}, term="tent"
            ),
            page(3, {"sku": 4, "salePrice": 1}, term="oar", status=503),
            (4, "oar", None, None, make_timestamp(0)),
        ]
    )
    result = build_catalog(
        spark, landing, str(tmp_path), per_term=2, run_date="2024-03-01"
    )

    assert (result.products, result.failed_responses) == (
        1,
        {"http_error": 1, "no_status": 1},
    )
    assert rows(read_csv(spark, str(tmp_path), "catalog", CATALOG.schema)) == [
        ("1", "", "Unknown", "Sporting Goods", "Road Bike", amount(5), day(1))
    ]


def test_new_catalog_overwrites_previous_unless_empty(spark, tables, empty, tmp_path):
    for sku in ("old", "new"):
        landing = tables(search_responses=[page(1, {"sku": sku, "salePrice": 5})])
        build_catalog(spark, landing, str(tmp_path))
    assert build_catalog(spark, empty, str(tmp_path)).products == 0
    catalog_df = read_csv(spark, str(tmp_path), "catalog", CATALOG.schema)
    assert rows(catalog_df.select("sku")) == [("new",)]


def test_product_names_are_preserved_from_search_hit_to_warehouse(
    spark, tables, tmp_path
):
    names = [
        "",
        " pad ",
        'a,"b"',
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "null",
        "🌲\t",
    ]
    hits = [
        {"sku": f"0{n}", "name": name, "salePrice": 1} for n, name in enumerate(names)
    ]
    build_catalog(spark, tables(search_responses=[page(1, *hits)]), str(tmp_path))
    set_up_warehouse(spark, str(tmp_path / "catalog"), str(tmp_path / "warehouse"))
    expected = [(hit["sku"], hit["name"]) for hit in hits]
    assert stored(spark, tmp_path / "warehouse", "sku", "product_name") == expected


def test_setup_maps_columns_by_header_rejects_malformed_files_and_is_idempotent(
    spark, tmp_path
):
    files = {
        "a.csv": f"\N{BYTE ORDER MARK}{HEADER}\r\nk1,Lamp,,Home,Lights,,2024-03-01\r\n",
        "b.csv": "first_seen,list_price,subcategory,category,brand,product_name,sku,aisle\n"
        "2024-03-01,9,Lights,Office,Dune,Lamp v2,k1,A\n\n2024-03-01,1.005,Hand,Tools,Borel,Saw,k2,",
        "c.csv": f"{HEADER}\nk3,Rake,Corvo,Garden,Hand,3,2024-03-01\nk4,Hoe,Corvo,Garden,Hand,3,x",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content.encode())

    for _ in range(2):
        result = set_up_warehouse(
            spark, str(tmp_path / "files"), str(tmp_path / "warehouse")
        )
        assert result.row_counts == {
            "dim_brand": 3,
            "dim_category": 3,
            "dim_product": 2,
        }
        [(name, *error_details)] = rows(result.refused_files)
        assert name.endswith("c.csv") and error_details == [1, "bad_date"]
        assert stored(
            spark, tmp_path / "warehouse", "sku", "brand_name", "list_price"
        ) == [
            ("k1", "", None),
            ("k2", "Borel", amount(1.01)),
        ]


def test_missing_catalog_raises_and_creates_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        set_up_warehouse(
            spark, str(tmp_path / "absent.csv"), str(tmp_path / "warehouse")
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("split_bytes", [700, 2**27])
def test_parsed_records_are_independent_of_file_split_size(
    spark, tmp_path, split_bytes
):
    rng = Random(2)
    names = [
        "Lamp",
        '"Two\nlines"',
        '27" wheel',
        '"a\r\n\n""b"",\n"',
        '"' + "long\n" * 400 + '"',
    ]
    files = [
        "\n".join(
            f"k{n},{rng.choices(names, [9, 9, 9, 9, 1])[0]},Acme" for n in range(150)
        ),
        *("".join(rng.choices('a,""\n\n\r', k=1500)) for _ in range(3)),
    ]
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        lines_df = catalog_files.read_catalog_lines(spark, str(tmp_path))
    expected = [
        (row,)
        for text in files
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]
    assert rows(lines_df.orderBy("seq").select(csv_fields("line"))) == expected


def test_reload_preserves_existing_rows_and_assigns_unused_surrogate_keys(
    spark, awkward
):
    original = Warehouse(spark, awkward)
    warehouse = Warehouse(spark, awkward).clone()
    load_catalog(warehouse, read_table(spark, awkward, CATALOG_ROWS))

    for table, child_table in zip(DIMENSIONS, (PRODUCTS, PRODUCTS, FACTS)):
        before, after = sorted_rows(original.read(table)), sorted_rows(
            warehouse.read(table)
        )
        (max_foreign_key,) = max(rows(original.read(child_table).select(table.key)))
        assert max_foreign_key > before[-1][0]
        assert after[: len(before)] == before
        new_keys = [row[0] for row in after[len(before) :]]
        assert new_keys and new_keys == list(
            range(max_foreign_key + 1, max_foreign_key + 1 + len(new_keys))
        )


def test_reload_resumes_interrupted_load_and_is_idempotent(spark, awkward):
    catalog_df = read_table(spark, awkward, CATALOG_ROWS)
    uninterrupted = Warehouse(spark, awkward).clone()
    resumed = Warehouse(spark, awkward).clone()
    load_catalog(uninterrupted, catalog_df)
    load_brands(resumed, catalog_df)
    for _ in range(2):
        load_catalog(resumed, catalog_df.repartition(3))
        for table in DIMENSIONS:
            assert sorted_rows(resumed.read(table)) == sorted_rows(
                uninterrupted.read(table)
            )


def test_load_dates_inserts_each_date_once(spark, empty):
    warehouse = Warehouse(spark, empty).clone()
    assert load_dates(warehouse, [day(3), day(1), day(3)]) == [day(1), day(3)]
    assert load_dates(warehouse, [day(1)]) == []
    assert warehouse.read(DATES).count() == 2
