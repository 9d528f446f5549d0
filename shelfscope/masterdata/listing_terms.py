"""Normalize listing names and brands so that reworded listings compare equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import fold_accents
from shelfscope.operators.joins import lookup_join, materialize_lookup

# Stop words and promotional phrases, which vary between listings of the same brand or product.
_STOP_WORDS = "and by co corp for gmbh inc llc ltd the with".split()
_PROMO_PATTERN = (
    r"\b(brand new|new season|new|genuine|official|authentic|on sale|sale|clearance|best ?seller"
    r"|open box|sealed|free (delivery|shipping)|20\d\d (range|model|collection))\b"
)
# Plural or possessive "s", plus the suffixes removed so "runner" and "running" share a stem.
_SUFFIX_PATTERN = (
    r"(?<=\p{L}{3})((?<=ch|sh|ss|x)es|(?<!s)s|(?<=\p{L}{4})(ers?|ings?))\b"
)
# Exclude three-letter words other than brands: in sizes and numerals, every letter matters.
_CORRECTABLE_TERM_PATTERN = r"\A(\p{L}{4,}|@\p{L}{3,})\z"


def brand_key(brand: Column) -> Column:
    """Normalize a brand to letters and digits without accents, case or legal suffix; '' if none."""
    return F.array_join(
        F.array_except(_tokenize(fold_accents(brand)), F.lit(_STOP_WORDS)), ""
    )


def extract_name_terms(name: Column, brand: Column) -> Column:
    """Extract a name's distinct stemmed words and numbers, excluding brand and promotional text."""
    cleaned_name = F.regexp_replace(fold_accents(name), _PROMO_PATTERN, " ")
    excluded_text = F.concat_ws(
        " ", fold_accents(brand), brand_key(brand), F.lit(" ".join(_STOP_WORDS))
    )
    return F.array_except(
        *(
            _tokenize(F.regexp_replace(t, _SUFFIX_PATTERN, ""))
            for t in (cleaned_name, excluded_text)
        )
    )


def infer_missing_brands(listings: DataFrame) -> DataFrame:
    """Fill in empty brands with a word from the product name that matches a stored brand."""
    stored_brands = (
        listings.filter("NOT is_new")
        .select(F.col("brand_key").alias("named"))
        .distinct()
    )
    unbranded = listings.filter("brand_key = ''")
    words = unbranded.select("is_new", "sku", F.explode("words").alias("named"))
    brand_matches = lookup_join(
        words, materialize_lookup(stored_brands), "named"
    ).groupBy("is_new", "sku")
    imputed = unbranded.join(
        brand_matches.agg(F.min("named").alias("named")), ["is_new", "sku"], "left"
    )
    brand = F.coalesce("named", "brand_key")
    remaining_words = F.array_except("words", F.array("named"))
    imputed = imputed.withColumns(
        {"brand_key": brand, "words": remaining_words}
    ).select(*listings.columns)
    return listings.filter("brand_key != ''").union(imputed)


def compute_term_weights(listings: DataFrame) -> DataFrame:
    """Return the corrected ``brand_key`` and weighted ``terms`` per ``is_new`` and ``sku``.

    Terms are weighted by inverse document frequency in the stored listings and sorted rarest first.
    A word or brand in no stored listing is corrected to the most frequent stored one an edit away.
    """
    brand_token = F.concat(F.lit("@"), "brand_key")
    occurrences = listings.select(
        "is_new", "sku", F.explode(F.array_append("words", brand_token)).alias("word")
    )
    vocabulary = materialize_lookup(
        occurrences.groupBy("word").agg(F.count_if(~F.col("is_new")).alias("uses"))
    )
    corrected = F.coalesce("respelled", F.struct("uses", "word"))
    weight = F.log1p(listings.agg(F.count("*")).scalar() / (corrected["uses"] + 1))
    terms = vocabulary.join(
        _find_spelling_corrections(vocabulary), "word", "left"
    ).select(
        "word",
        F.struct(weight.alias("weight"), corrected["word"].alias("word")).alias("term"),
    )
    is_brand = F.col("word").startswith("@")
    return (
        lookup_join(occurrences, materialize_lookup(terms), "word")
        .groupBy("is_new", "sku")
        .agg(
            F.max(F.when(is_brand, F.substr("term.word", F.lit(2)))).alias("brand_key"),
            F.sort_array(F.collect_set(F.when(~is_brand, F.col("term"))), False).alias(
                "terms"
            ),
        )
    )


def _tokenize(text: Column) -> Column:
    """Split text into runs of letters and decimal numbers, so "750ml" matches "750 ml"."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+(?:\.\p{N}+)?"), 0)


def _find_spelling_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map unknown words to stored words one edit away, using symmetric delete matching.

    Such words are equal after deleting at most one letter from each, which allows an equi-join.
    """
    word = F.col("word")
    positions = F.sequence(
        F.when(word.startswith("@"), 2).otherwise(1), F.length(word) + 1
    )
    deletions = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(word, F.lit(""), pos, 1))
    )
    variants = vocabulary.filter(word.rlike(_CORRECTABLE_TERM_PATTERN)).withColumn(
        "stem", F.explode(deletions)
    )
    known_variants = variants.filter(F.col("uses") > 0).select(
        "stem", F.struct("uses", word).alias("known")
    )
    known_word = F.col("known.word")
    is_transposition = F.sort_array(F.split(word, "")) == F.sort_array(
        F.split(known_word, "")
    )
    return (
        variants.filter(F.col("uses") == 0)
        .join(known_variants, "stem")
        .filter((F.levenshtein(word, known_word, 1) == 1) | is_transposition)
        .groupBy(word)
        .agg(F.max("known").alias("respelled"))
    )
