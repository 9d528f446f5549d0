"""Small seeded edge-case tables with frequent ties, nulls, duplicates and dangling foreign keys.

All data, including the malformed response bodies and CSV lines, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
from random import Random

from shelfscope.schemas import CATALOG
from tests.support import (
    make_timestamp,
    make_date_row,
    day,
    make_fact,
    listing,
    make_observation,
    product,
)

PRICES = [-5, 0, 0.01, 4.99, 5, 9, 10, 10, 10, 10.01, 20, 20.01, 99999999.99]
NAMES = [
    "Lamp",
    " lamp ",
    "LAMP",
    "",
    "Émail",
    "émail",
    '27" wheel, red',
    "a\\",
    "a\r\nb",
    "🌲",
]
BRANDS = ["Acme", "acme", "Acme ", "", "Ørn, Ltd."]
PAIRS = [
    ("Home", "Lights"),
    ("Home", ""),
    ("Tools", "Lights"),
    ("", ""),
    ("🌲", "Ａ"),
    ("Ａ", "🌲"),
]
STORED_SKUS = ["", "007", "7", " 7", "K1", *(f"k{number}" for number in range(1, 26))]
NEW_SKUS = ["k1 ", *(f"n{number}" for number in range(1, 9))]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "[{}]",
    "7",
    "<html>",
    "{} {}",
    "{}x",
    "{'a': 1}",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    random = Random(seed)
    modes = [*["feed"] * 9, *["retailer"] * 4, *["api"] * 4, "Feed", ""]
    random.shuffle(modes)
    return {
        **_warehouse(random),
        "catalog_rows": [
            _random_listing(random, seq) for seq in random.sample(range(500), 60)
        ],
        "catalog_lines": _random_catalog_lines(random),
        "ingest_runs": [
            (
                run_id,
                day(40 + run_id % 7),
                mode,
                make_timestamp(43, random.choice([0, 11, 23.9])),
            )
            for run_id, mode in enumerate(modes)
        ],
        "observations": _random_landed_rows(random, 900, _random_observation),
        "search_responses": _random_landed_rows(random, 40, _random_search_response),
        "price_responses": _random_landed_rows(random, 400, _random_retailer_response),
        "generic_responses": _random_landed_rows(random, 400, _random_generic_response),
    }


def _warehouse(random: Random) -> dict[str, list[tuple]]:
    """Generate the star schema tables.

    Dangling foreign keys are just above the maximum stored key, to catch loads that reuse them.
    """
    products = [
        product(
            product_id,
            sku,
            random.choice(NAMES),
            random.randint(1, len(BRANDS) + 1),
            random.randint(1, len(PAIRS) + 1),
            random.choice([None, *PRICES]),
            random.random() < 0.7,
        )
        for product_id, sku in enumerate(STORED_SKUS, 1)
    ]
    facts = []
    for product_id in range(1, len(products) + 3):
        prices = random.sample(PRICES, random.choice([1, 2, 3]))
        for day_offset in random.sample(
            range(45), random.choice([0, 1, 2, 16, 40, 40])
        ):
            flags = random.random() < 0.6, random.random() < 0.4
            facts.append(
                make_fact(product_id, day_offset, random.choice(prices), *flags)
            )
    random.shuffle(facts)
    return {
        "dim_brand": list(enumerate(BRANDS, 1)),
        "dim_category": [
            (category_id, *pair) for category_id, pair in enumerate(PAIRS, 1)
        ],
        "dim_product": products,
        "dim_date": [
            make_date_row(day(day_offset))
            for day_offset in random.sample(range(47), 35)
        ],
        "fact_price_history": [row for row in facts if row[2] != day(20)],
    }


def _random_listing(random: Random, seq: int) -> tuple:
    return listing(
        seq,
        random.choice([*STORED_SKUS[:20], *NEW_SKUS]),
        random.choice(NAMES),
        random.choice([*BRANDS, "Borel", " ACME"]),
        random.choice([*PAIRS, ("Tools", ""), ("Garden", "Lights")]),
        random.choice([None, *PRICES]),
    )


def _random_catalog_lines(random: Random) -> list[tuple]:
    file_overrides = [
        *[{}] * 4,
        *({"list_price": price} for price in ["1e3", "123456789", " 5", "-"]),
        *(
            {"first_seen": date}
            for date in ["2023-02-29", "2024-3-1", "", "2024-03-01 "]
        ),
    ]
    files = {
        f"file{i}.csv": _random_csv_file(random, overrides)
        for i, overrides in enumerate(file_overrides)
    }
    header = ",".join(CATALOG.columns)
    files["header_only.csv"] = ["", header]
    files["ragged.csv"] = [
        header,
        "a,b",
        "a,b,c,d,e,1,2024-03-01,",
        " ",
        "a,b,c,d,e,1,2024-03-01",
    ]
    files["renamed.csv"] = [header.replace("sku", "SKU"), "a,b"]
    file_name_per_line = [name for name, lines in files.items() for _ in lines]
    random.shuffle(file_name_per_line)
    return [
        (seq, name, files[name].pop(0)) for seq, name in enumerate(file_name_per_line)
    ]


def _random_csv_file(
    random: Random, last_row_overrides: dict[str, str]
) -> list[str | None]:
    buffer = io.StringIO()
    columns = random.sample([*CATALOG.columns, "aisle"], len(CATALOG.columns) + 1)
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.DictWriter(buffer, columns, quoting=quoting)
    writer.writeheader()
    for overrides in [*[{}] * 6, last_row_overrides]:
        record = dict(zip(CATALOG.columns, _random_listing(random, 0)[1:]))
        record["product_name"] = record["product_name"].replace("\r\n", '""')
        record["list_price"] = random.choice(
            ["", "5", "+1.005", "-1.005", "0.004", ".5", "12."]
        )
        writer.writerow(record | overrides)
    return [None, *buffer.getvalue().split("\r\n")]


def _random_landed_rows(random: Random, count: int, make_row) -> list[tuple]:
    """Generate rows that arrive out of run and date order, including some duplicates."""
    rows = [
        make_row(random, seq) for seq in random.sample(range(-count, 5 * count), count)
    ]
    return rows + random.choices(rows, k=count // 10)


def _random_observation(random: Random, seq: int) -> tuple:
    run_id = random.randrange(1, 22)
    flags = random.choices([True, False, None], [3, 2, 1], k=2)
    sku = random.choice([*["k2"] * 20, None, *STORED_SKUS, *NEW_SKUS[:-2]])
    omit_price = (run_id % 5 == 0 or sku not in STORED_SKUS) and random.random() < 0.1
    price = (
        None
        if omit_price and (sku not in NEW_SKUS or run_id % 5 == 0)
        else random.choice(PRICES)
    )
    return make_observation(
        seq, run_id, sku, 30 + seq // 200 + random.randint(-4, 4), price, *flags
    )


def _random_search_response(random: Random, seq: int) -> tuple:
    def make_search_hit() -> dict:
        category_path = random.choices(
            [None, "", *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"], k=random.choice([0, 1, 3])
        )
        return _randomly_omit_fields(
            random,
            sku=random.choice(["", 7, "007", *range(30)]),
            name=random.choice([*NAMES, "🌲" * 130]),
            salePrice=random.choice(PRICES),
            regularPrice=random.choice(PRICES),
            manufacturer=random.choice(BRANDS),
            categoryPath=[
                _randomly_omit_fields(random, name=name) for name in category_path
            ],
        )

    search_term = random.choice(
        ["tent", "tent", "tent", "Tent", "two-person ÉCRU 4x4", "men's", ""]
    )
    body = _randomly_omit_fields(
        random, products=[make_search_hit() for _ in range(random.choice([0, 3, 12]))]
    )
    return seq, search_term, *_random_response_fields(random, body)


def _random_retailer_response(random: Random, seq: int) -> tuple:
    request = _random_request(random, seq)
    offers = [
        _randomly_omit_fields(
            random, sku=7, onSale=random.random() < 0.5, onlineAvailability=True
        )
        | _random_price_field(random, request, "salePrice")
        for _ in range(random.choice([0, 1, 1, 1, 2]))
    ]
    return *request, *_random_response_fields(
        random, _randomly_omit_fields(random, products=offers)
    )


def _random_generic_response(random: Random, seq: int) -> tuple:
    request = _random_request(random, seq)
    availability = random.choice(["InStock", "InStock", "instock", "InStock ", ""])
    body = _randomly_omit_fields(
        random, availability=availability, onSale=True, shipping={"price": 3}
    )
    return *request, *_random_response_fields(
        random, body | _random_price_field(random, request, "price")
    )


def _random_request(random: Random, seq: int) -> tuple:
    sku = random.choice([*STORED_SKUS[:8], "n1"])
    return seq, random.randrange(1, 22), sku, day(random.randrange(42, 50))


def _random_price_field(random: Random, request: tuple, field_name: str) -> dict:
    """Generate a price field. Only some runs have missing prices, so the others can be loaded."""
    price_field = {field_name: random.choice(PRICES)}
    return (
        _randomly_omit_fields(random, **price_field)
        if request[1] % 3 == 0
        else price_field
    )


def _randomly_omit_fields(random: Random, **fields) -> dict:
    """Return the fields with some randomly dropped or set to null."""
    retained_fields = {
        name: value for name, value in fields.items() if random.random() < 0.9
    }
    return {
        name: value if random.random() < 0.9 else None
        for name, value in retained_fields.items()
    }


def _random_response_fields(random: Random, payload: dict) -> tuple:
    body = json.dumps(
        payload, indent=random.choice([None, 1]), ensure_ascii=random.random() < 0.5
    )
    truncated_body = body[: random.randrange(len(body))]
    body = random.choices(
        [body, truncated_body, random.choice(MALFORMED_BODIES)], [8, 1, 1]
    )[0]
    status = random.choices([200, 399, 400, 503, None], [16, 1, 1, 1, 1])[0]
    return (
        status,
        body,
        make_timestamp(43, random.choice([0, 0.99, 1, 6, 6.01, 23.5, 24])),
    )
