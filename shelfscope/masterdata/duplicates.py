"""Fuzzy-match new listings to the stored products they duplicate under another SKU.

Brands must match, allowing for spelling differences. Names are compared as sets of normalized
terms, using IDF-weighted overlap. Conflicting words, a different category and a large list price
gap each lower the similarity, and a different number or size rules out a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.masterdata.listing_terms import (
    brand_key,
    extract_name_terms,
    compute_term_weights,
    infer_missing_brands,
)
from shelfscope.operators.dimensions import unseen_products
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.ranking import get_first_per_key
from shelfscope.operators.star import StarSchema
from shelfscope.scratch import stage

# Numbers, sizes and Roman numerals, which distinguish product variants.
_VARIANT_PATTERN = r"\A(\p{N}.*|[a-z]{1,2}|iii|x+[sl])\z"
# Penalty multipliers applied to the similarity for each kind of mismatch.
_IF_WORDS_CONFLICT = 0.85
_IF_CATEGORY_DIFFERS = 0.97
_IF_PRICE_IS_FAR = 0.85
_FAR_PRICE_RATIO = 2
# An omitted word is penalized less than an added one, which may indicate an accessory.
_OMISSION_WEIGHT = 0.6


def find_duplicate_listings(
    star: StarSchema, catalog: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Run `match_listings` on the SKUs in ``catalog`` that are not stored yet."""
    return match_listings(star, unseen_products(catalog, star.products), min_similarity)


def match_listings(
    star: StarSchema, new_listings: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Return the best stored match, if any, for each catalog row in ``new_listings``.

    Input SKUs must be unique. Among ``stored_copies`` with the same brand and terms, the lowest SKU
    is returned. A listing without a brand can match any brand; one without terms never matches.
    """
    stored = star.listed_products().withColumnRenamed("brand_name", "brand")
    listings = stage(
        _normalize_listings(new_listings, True).union(
            _normalize_listings(stored, False)
        ),
        "listings",
    )
    weighted_terms = compute_term_weights(
        stage(infer_missing_brands(listings.drop("listing")), "words")
    )
    with_terms = weighted_terms.join(
        listings.drop("brand_key", "words"), ["is_new", "sku"]
    )
    term_set_hash = F.sha2(F.concat_ws(" ", "brand_key", "terms.word"), 256)
    with_terms = stage(
        with_terms.filter("size(terms) > 0").withColumn("wording", term_set_hash),
        "terms",
    )

    # Deduplicate by brand and terms so that equivalent listings are compared only once.
    first_listing = F.min(F.struct("sku", "listing", "brand_key", "terms")).alias(
        "first"
    )
    term_sets = with_terms.groupBy("is_new", "wording").agg(
        first_listing, F.count("*").alias("copies")
    )
    term_sets = stage(
        term_sets.select("is_new", "wording", "first.*", "copies"), "wordings"
    )
    candidates = stage(_find_similar_term_sets(term_sets, min_similarity), "candidates")

    listing, match = F.col("listing"), F.col("match")
    same_category = listing["pair"].eqNullSafe(match["pair"])
    prices = listing["list_price"], match["list_price"]
    has_price_gap = (F.least(*prices) > 0) & (
        F.greatest(*prices) > _FAR_PRICE_RATIO * F.least(*prices)
    )
    similarity = (
        F.col("overlap")
        * F.when(same_category, 1.0).otherwise(_IF_CATEGORY_DIFFERS)
        * F.when(has_price_gap, _IF_PRICE_IS_FAR).otherwise(1.0)
    )
    incoming = with_terms.filter("is_new").select("sku", "wording", "listing")
    matches = lookup_join(incoming, candidates, "wording").select(
        "sku",
        "listing.product_name",
        "listing.brand",
        "matched_sku",
        match["product_name"].alias("matched_name"),
        match["brand"].alias("matched_brand"),
        similarity.alias("similarity"),
        "stored_copies",
        same_category.alias("same_category"),
        (-similarity).alias("rank"),
    )
    above_threshold = matches.filter(F.col("similarity") >= min_similarity)
    return get_first_per_key(above_threshold, ["sku"], ["rank", "matched_sku"]).drop(
        "rank"
    )


def _normalize_listings(products: DataFrame, is_new: bool) -> DataFrame:
    brand = F.coalesce("brand", F.lit(""))
    category_pair = F.struct("category", "subcategory").alias("pair")
    return products.select(
        F.lit(is_new).alias("is_new"),
        "sku",
        brand_key(brand).alias("brand_key"),
        extract_name_terms(F.col("product_name"), brand).alias("words"),
        F.struct("product_name", "brand", category_pair, "list_price").alias("listing"),
    )


def _find_similar_term_sets(term_sets: DataFrame, min_overlap: float) -> DataFrame:
    """Find pairs of new and stored term sets with a weighted overlap of at least ``min_overlap``.

    Candidates are blocked on their brand and their two rarest shared terms, so sharing one common
    word is not enough. Blocks that are still large are salted rather than truncated.
    """
    brand = F.col("brand_key")
    is_unbranded = F.col("brand_key") == ""
    min_stored_fraction = (
        _OMISSION_WEIGHT
        * min_overlap
        / (1 - min_overlap + _OMISSION_WEIGHT * min_overlap)
    )
    min_fraction = F.when(F.col("is_new"), min_overlap).otherwise(min_stored_fraction)
    keyed = term_sets.withColumn("key", F.explode(_keys(F.col("terms"), min_fraction)))
    # Wildcard blocks: "?" joins unbranded new listings to all stored ones, and "!" the reverse.
    new, stored = (
        keyed.filter(F.col("is_new") == is_new).withColumn(
            "block",
            F.explode(
                F.when(is_unbranded, F.lit(unbranded_blocks)).otherwise(
                    F.array(brand, F.lit(wildcard))
                )
            ),
        )
        for is_new, unbranded_blocks, wildcard in (
            (True, ["?"], "!"),
            (False, ["?", "!"], "?"),
        )
    )
    pairs = lookup_join(
        stored.select(
            "block", "key", "sku", "listing", "copies", F.col("terms").alias("theirs")
        ),
        new.select("block", "key", "wording", "terms"),
        ["block", "key"],
    )
    added = F.array_except("terms", "theirs")
    missing = F.array_except("theirs", "terms")
    conflict_penalty = F.when(
        F.size(added) * F.size(missing) > 0, _IF_WORDS_CONFLICT
    ).otherwise(1.0)
    shared_weight = _sum_term_weights(F.array_intersect("terms", "theirs"))
    differing_terms = F.concat(added, missing)
    overlap = (
        conflict_penalty
        * shared_weight
        / (
            shared_weight
            + _sum_term_weights(added)
            + _OMISSION_WEIGHT * _sum_term_weights(missing)
        )
    )
    return (
        pairs.filter(
            ~F.exists(
                differing_terms, lambda term: term["word"].rlike(_VARIANT_PATTERN)
            )
        )
        .select(
            "wording",
            F.col("sku").alias("matched_sku"),
            F.col("listing").alias("match"),
            F.col("copies").alias("stored_copies"),
            overlap.alias("overlap"),
        )
        .filter(F.col("overlap") >= min_overlap)
        .distinct()
    )


def _keys(terms: Column, min_fraction: Column) -> Column:
    """Generate blocking keys from pairs of terms using prefix filtering.

    A pair qualifies if it can be the two rarest terms of a subset with at least ``min_fraction`` of
    the total weight. A term that suffices alone is paired with null, so short names have keys too.
    """

    def build_pair_keys(slack: Column) -> Column:
        def prefix_weight(length: Column) -> Column:
            return _sum_term_weights(F.slice(terms, 1, length))

        def build_keys_from(first_index: Column) -> Column:
            max_prefix_weight = slack + terms[first_index]["weight"]
            second_indices = F.filter(
                F.sequence(first_index + 1, F.size(terms)),
                lambda i: prefix_weight(i) <= max_prefix_weight,
            )
            return F.transform(
                second_indices,
                lambda i: F.xxhash64(
                    terms[first_index]["word"], F.get(terms, i)["word"]
                ),
            )

        first_indices = F.filter(
            F.sequence(F.lit(0), F.size(terms) - 1), lambda i: prefix_weight(i) <= slack
        )
        return F.flatten(F.transform(first_indices, build_keys_from))

    return F.flatten(
        F.transform(
            F.array(_sum_term_weights(terms) * (1 - min_fraction) + 1e-9),
            build_pair_keys,
        )
    )


def _sum_term_weights(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term["weight"])
