"""Test duplicate listing detection and relisted SKU grouping. The misspelt names are synthetic."""

from __future__ import annotations

from random import Random

from shelfscope.masterdata import queries
from tests.support import (
    large_table_plans,
    listing,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)


def collect_sku_matches(spark, path) -> dict[str, str]:
    return dict(
        rows(queries.duplicate_listings(spark, path).select("sku", "matched_sku"))
    )


def test_matches_reworded_names_but_not_different_products(spark, tables):
    existing = [
        "Halvar Floor Pump 100",
        "Halvar Floor Pump 720",
        "Acme Summit Tent Duo",
        "",
        "Tent",
    ]
    cases = {
        "recased": ("  HALVAR floor-pump, 100 ", "acme", "k0"),
        "reordered": ("Pump 720 Halvar (floor)", "Acme, Ltd.", "k1"),
        "extended": ("Summit Tent Duo (new season)", "Acme", "k2"),
        "shortened": ("Halvar Pump 720", "", "k1"),
        "misspelt": ("Halvra Flooor Pump 100", "Acme", "k0"),
        "other size": ("Halvar Floor Pump 101", "Acme", None),
        "other brand": ("Halvar Floor Pump 100", "Borel", None),
        "other tent": ("Valley Tent", "Acme", None),
        "nameless": ("", "Acme", None),
    }
    path = tables(
        **make_dimensions(
            *(product(key, name=name) for key, name in enumerate(existing))
        ),
        catalog_rows=[
            listing(seq, sku, *cases[sku][:2]) for seq, sku in enumerate(cases)
        ],
    )
    assert collect_sku_matches(spark, path) == {
        sku: match for sku, (*_, match) in cases.items() if match
    }


def test_selects_most_similar_listing_and_counts_its_duplicates(spark, tables):
    existing = [product(0, name="Summit Tent Duo Pro"), product(1, name="Summit Tent")]
    existing += [product(key, name="Summit Tent Duo") for key in range(2, 10)]
    path = tables(
        **make_dimensions(*existing),
        catalog_rows=[listing(1, "new", "summit tent duo")],
    )
    matches_df = queries.duplicate_listings(spark, path)
    assert rows(matches_df.select("matched_sku", "similarity", "stored_copies")) == [
        ("k2", 1.0, 8)
    ]


def test_matches_word_forms_units_brand_spellings_and_short_names(spark, tables):
    existing = [
        "Trail Running Shoe Blue",
        "Waterproof Hiking Jacket Men",
        "Steel Bottle 750 ml",
    ]
    existing += ["Tent", "Summit Tent Duo", "Pump 100"]
    cases = {
        "word form": ("Trail Runner Shoe Blue", "Acme", "k0"),
        "possessive": ("Mens Waterproof Hiking Jacket", "Acme", "k1"),
        "unit": ("Steel Bottle 750ml", "Acme", "k2"),
        "accent": ("Summit Tent Duo", "Acmé", "k4"),
        "hyphen": ("Summit Tent Duo", "Ac-me", "k4"),
        "typo in brand": ("Summit Tent Duo", "Acm", "k4"),
        "brand in name": ("Acme Summit Tent Duo", "", "k4"),
        "one word": ("Tent", "Acme", "k3"),
        "two words": ("Pump 100", "Acme", "k5"),
        "accessory": ("Summit Tent Duo Footprint", "Acme", None),
        "other number": ("Pump 101", "Acme", None),
        "other colour": ("Trail Running Shoe Red", "Acme", None),
    }
    path = tables(
        **make_dimensions(
            *(product(key, name=name) for key, name in enumerate(existing))
        ),
        catalog_rows=[
            listing(seq, sku, *cases[sku][:2]) for seq, sku in enumerate(cases)
        ],
    )
    assert collect_sku_matches(spark, path) == {
        sku: match for sku, (*_, match) in cases.items() if match
    }


def test_precision_and_recall_on_synthetic_duplicates_and_hard_negatives(spark, tables):
    rng = Random(4)
    product_types = ["Tent", "Bench", "Paddle", "Stove"]
    variants = ["S", "XL", "200", "350", "Moss", "Dune"]
    models = ["".join(rng.choices("abdeiklmnortuv", k=9)) for _ in range(40)]
    existing = [
        [model, rng.choice(product_types), variant]
        for model in models
        for variant in variants[::2]
    ]

    def make_noisy_name(
        model: str, product_type: str, variant: str, *extra_tokens: str
    ) -> str:
        typo_index = rng.randrange(len(model))
        model = rng.choice(
            [model, model.upper(), model[:typo_index] + model[typo_index + 1 :]]
        )
        tokens = [
            model,
            rng.choice([product_type, f"{product_type}s"]),
            variant,
            *extra_tokens,
            rng.choice(["", "Acme"]),
        ]
        promo_suffix = rng.choice(["", " - free delivery", " (open box)", " NEW"])
        return (
            rng.choice([" ", "/", ", "]).join(rng.sample(tokens, len(tokens)))
            + promo_suffix
        )

    duplicates = {
        f"copy{key}": make_noisy_name(*tokens) for key, tokens in enumerate(existing)
    }
    negatives = [
        make_noisy_name(*tokens[:2], rng.choice(variants[1::2])) for tokens in existing
    ]
    negatives += [
        make_noisy_name(*tokens, rng.choice(["Cover", "Wall Mount"]))
        for tokens in existing
    ]
    names = duplicates | {f"miss{i}": name for i, name in enumerate(negatives)}
    path = tables(
        **make_dimensions(
            *(
                product(key, name=" ".join(tokens))
                for key, tokens in enumerate(existing)
            )
        ),
        supplier_listings=[
            listing(seq, *pair) for seq, pair in enumerate(names.items())
        ],
    )
    with large_table_plans(spark):
        matches = rows(
            queries.supplier_matches(spark, path).select("sku", "matched_sku")
        )
    true_positives = sum(sku == f"copy{match[1:]}" for sku, match in matches)
    assert true_positives >= 0.97 * len(matches) and true_positives >= 0.95 * len(
        duplicates
    )


def test_matches_despite_extra_low_weight_token_on_either_side(spark, tables):
    rare_tokens = [
        [f"{prefix * 4}{suffix * 4}" for prefix in "abcd"] for suffix in "efghijklmnop"
    ]
    existing = [
        product(key, name=" ".join([*tokens, "outdoor"]))
        for key, tokens in enumerate(rare_tokens[1:])
    ]
    names = [
        " ".join(rare_tokens[1]),
        " ".join([*rare_tokens[0], "outdoor"]),
        " ".join(rare_tokens[2][2:] + ["outdoor"]),
    ]
    path = tables(
        **make_dimensions(*existing, product(99, name=" ".join(rare_tokens[0]))),
        catalog_rows=[listing(seq, f"n{seq}", name) for seq, name in enumerate(names)],
    )
    assert collect_sku_matches(spark, path) == {"n0": "k0", "n1": "k99"}


def test_empty_input_returns_no_matches(spark, empty):
    assert collect_sku_matches(spark, empty) == {}


def test_groups_relisted_skus_transitively_including_high_frequency_names(
    spark, tables
):
    skus = [f"s{i:03}" for i in Random(5).sample(range(40), 40)]
    names = [
        (sku, f"Name {i + offset}") for i, sku in enumerate(skus) for offset in (0, 1)
    ]
    names += [(f"t{i}", " name 7") for i in range(500)]
    names += [("u1", ""), ("u2", " ")]
    path = tables(catalog_rows=[listing(seq, *pair) for seq, pair in enumerate(names)])
    *linked, first_blank, second_blank = sorted_rows(
        queries.relisted_groups(spark, path)
    )
    assert {row[1:] for row in linked} == {("s000", 540)} and len(linked) == 540
    assert (first_blank, second_blank) == (("u1", "u1", 1), ("u2", "u2", 1))
