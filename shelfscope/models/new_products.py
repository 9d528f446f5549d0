"""Predict a category and list price for new catalog products, trained on existing products.

Tokens are hashed into a fixed number of features, so model size does not grow with the catalog.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import fold_ascii, words
from shelfscope.models.evaluation import EvaluationResult, evaluate, mean_abs_log_error
from shelfscope.operators.dimensions import unseen_products
from shelfscope.operators.joins import lookup_join
from shelfscope.operators.star import StarSchema

_NUM_FEATURES = 2**16


def suggest_categories(star: StarSchema, catalog: DataFrame) -> EvaluationResult:
    """Predict a top-level category for each new SKU using naive Bayes on product name tokens.

    Reports accuracy against the catalog category, with a majority-class baseline.
    """
    tokens = words("product_name").alias("tokens")
    train_df = lookup_join(star.products, star.categories, "category_id").select(
        tokens, "category"
    )
    new_df = unseen_products(catalog, star.products).select(
        "sku", "product_name", F.col("category").alias("catalog_category"), tokens
    )
    predicted_category = majority_category = F.lit(None).cast("string")
    if not train_df.isEmpty():
        indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
        classifier = Pipeline(stages=[_build_hashing_tf(), NaiveBayes(smoothing=0.03)])
        new_df = classifier.fit(indexer.transform(train_df)).transform(new_df)
        predicted_category = F.get(
            F.lit(list(indexer.labels)), F.col("prediction").cast("int")
        )
        majority_category = F.lit(indexer.labels[0])

    def compute_accuracy(category: Column) -> Column:
        return F.avg((category == F.col("catalog_category")).cast("double"))

    predictions_df = new_df.withColumn("predicted_category", predicted_category)
    return evaluate(
        "category-suggestions",
        predictions_df.select(
            "sku", "product_name", "catalog_category", "predicted_category"
        ),
        accuracy=compute_accuracy(F.col("predicted_category")),
        baseline_accuracy=compute_accuracy(majority_category),
    )


def estimate_list_prices(star: StarSchema, catalog: DataFrame) -> EvaluationResult:
    """Estimate a list price for each new SKU from its name, brand and category.

    Fits a ridge regression on log price. Reports mean absolute log error, with a baseline that
    always predicts the training median.
    """
    list_price = F.col("list_price")
    train_df = (
        star.listed_products()
        .filter(list_price > 0)
        .select(_listing_tokens("brand_name"), F.log(list_price).alias("label"))
    )
    new_df = unseen_products(catalog, star.products).select(
        "*", _listing_tokens("brand")
    )
    estimate = F.lit(None).cast("double")
    train_count, median_log_price = train_df.agg(
        F.count("*"), F.percentile_approx("label", 0.5)
    ).first()
    if train_count:
        ridge = LinearRegression(
            regParam=0.5 / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=40,
            tol=1e-4,
        )
        new_df = (
            Pipeline(stages=[_build_hashing_tf(), ridge])
            .fit(train_df)
            .transform(new_df)
        )
        estimate = F.exp("prediction")
    return evaluate(
        "list-price-estimates",
        new_df.select("sku", list_price, estimate.alias("estimated_price")),
        error=mean_abs_log_error(F.col("estimated_price"), list_price),
        baseline_error=mean_abs_log_error(
            F.exp(F.lit(median_log_price).cast("double")), list_price
        ),
    )


def _build_hashing_tf() -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )


def _listing_tokens(brand_col: str) -> Column:
    attribute_tokens = F.array(
        F.concat(F.lit("brand="), fold_ascii(brand_col)),
        F.concat(F.lit("category="), "category"),
        F.concat(F.lit("subcategory="), "category", F.lit("/"), "subcategory"),
    )
    return F.concat(words("product_name"), F.array_compact(attribute_tokens)).alias(
        "tokens"
    )
