"""Predict purchase refunds with a classifier trained on earlier purchases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store
from shoplens.functions.columns import as_double
from shoplens.models.classifier import Classifier, quantized_log1p, token
from shoplens.operators.purchases import is_refunded


def score_refund_risk(facts: DataFrame, score_from: date) -> DataFrame:
    """Return ``row_order``, ``refunded`` and ``risk`` for purchases on or after ``score_from``.

    The features are a purchase's categories, value, item count and payment method, and the
    buyer's ``age``, which ``facts`` must include. The model is trained on earlier purchases only,
    so the status of a scored purchase never leaks into any risk score.
    """
    purchases = facts.groupBy("row_order", "age").agg(
        F.min(F.to_date("ts")).alias("day"),
        F.bool_or(is_refunded()).alias("label"),
        F.collect_set(token("category", F.col("category"))).alias("categories"),
        F.min("payment_method").alias("method"),
        quantized_log1p(F.sum("price")).alias("value"),
        quantized_log1p(F.count("*")).alias("size"),
    )
    age_bucket = F.floor(as_double("age") / 10)
    tokens = F.concat(
        "categories",
        F.array(token("method", F.col("method")), token("age", age_bucket)),
    )
    examples = store(
        purchases.select(
            "row_order", "day", "label", "value", "size", tokens.alias("tokens")
        )
    ).df
    is_holdout = F.col("day") >= score_from
    classifier = Classifier(examples.filter(~is_holdout), numbers=["value", "size"])
    scored = examples.filter(is_holdout).withColumn("risk", classifier.chance())
    return scored.selectExpr("row_order", "label AS refunded", "risk")
