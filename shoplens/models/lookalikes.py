"""Lookalike model that predicts high-value users from their profile, before they have history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import as_double
from shoplens.models.classifier import Classifier, quantized_log1p, token
from shoplens.operators.cleaning import parse_dates
from shoplens.operators.histories import extract_value_measures
from shoplens.operators.segments import (
    Thresholds,
    exceeds_thresholds,
    checkpoint_measures,
)

# These columns and income are the only features the model may use.
PROFILE_COLUMNS = ("age", "gender", "country", "is_active", "registration_date")


def _build_examples(measures: DataFrame, thresholds: Thresholds) -> DataFrame:
    income = as_double("income")
    tokens = F.array(
        token("above_mean_income", income > thresholds["income"]),
        token("age", F.floor(as_double("age") / 10)),
        token("registered", F.year("registration_date")),
        *(token(name, F.col(name)) for name in ("gender", "country", "is_active")),
    )
    return parse_dates(measures, ["registration_date"]).withColumns(
        {
            "label": F.coalesce(exceeds_thresholds(thresholds), F.lit(False)),
            "tokens": tokens,
            "log_income": quantized_log1p(income),
        }
    )


def high_value_lookalikes(users: DataFrame, new_users: DataFrame) -> DataFrame:
    """Score ``new_users`` by profile similarity to the high-value rows of ``users``.

    ``high_value`` is the true label: whether a new user exceeds the thresholds computed from
    ``users``. New users' histories affect only that column and never leak into the ``score``.
    """
    training = checkpoint_measures(users, PROFILE_COLUMNS)
    classifier = Classifier(
        _build_examples(training.df, training.metrics), numbers=["log_income"]
    )
    return _build_examples(extract_value_measures(new_users), training.metrics).select(
        "row_order",
        "id",
        F.col("label").alias("high_value"),
        classifier.chance().alias("score"),
    )
