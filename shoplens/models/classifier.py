"""Logistic regression over a few numeric features and any number of hashed text tokens."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.execution import store

# Hash each token to two weights so that a single hash collision does no harm.
_HASHES_PER_TOKEN = 2
_WEIGHTS_PER_TOKEN = 16
# Cap on the hashed feature dimension. Beyond it collisions increase, but no token is dropped.
_MAX_WEIGHTS = 2**22

# L2 regularization strength in equivalent examples, so its effect shrinks as the data grows.
PRIOR_EXAMPLES = 30.0


def token(name: str, value: Column) -> Column:
    """Encode a categorical feature as a ``name=value`` token. Null is treated as its own category."""
    return F.concat_ws("=", F.lit(name), F.trim(value.cast("string")))


def quantized_log1p(value: Column) -> Column:
    """Return log(1 + value) rounded to 0.1. Always finite; null and negative values count as 0."""
    return (
        F.rint(10 * F.log1p(F.least(F.greatest(value, F.lit(0.0)), F.lit(1e12)))) / 10
    )


def _token_hashes() -> Column:
    hashes_sql = ", ".join(
        f"xxhash64({seed}, token)" for seed in range(_HASHES_PER_TOKEN)
    )
    return F.expr(f"flatten(transform(tokens, token -> array({hashes_sql})))")


class Classifier:
    """Predicts a boolean ``label`` from the ``tokens`` array and the numeric columns in ``numbers``.

    Identical examples are aggregated into one weighted row, so with quantized features the
    optimizer iterates over far fewer rows than the input has. Feature hashing uses every token
    without collecting a vocabulary. Scoring is a plain column expression, so it also works on
    streaming DataFrames.
    """

    def __init__(self, examples: DataFrame, numbers: Sequence[str]):
        aggregated = store(
            examples.groupBy(
                F.col("label").cast("double"),
                F.sort_array("tokens").alias("tokens"),
                *numbers,
            ).agg(F.count("*").alias("weight")),
            n_examples=F.sum("weight"),
            base_rate=F.expr("sum(label * weight) / sum(weight)"),
        )
        self.base_rate = aggregated.metrics["base_rate"] or 0.0
        self.intercept = 0.0
        self.number_weights: dict[str, float] = {}
        self.token_weights: list[float] = []
        if 0 < self.base_rate < 1:
            self._fit(aggregated.df, aggregated.metrics["n_examples"], numbers)

    def _fit(
        self, examples: DataFrame, n_examples: int, numbers: Sequence[str]
    ) -> None:
        tokens_df = examples.select(F.explode("tokens").alias("token"))
        (n_tokens,) = tokens_df.agg(F.approx_count_distinct("token")).first()
        n_features = min(
            2 ** (_WEIGHTS_PER_TOKEN * n_tokens).bit_length(), _MAX_WEIGHTS
        )
        hashing_tf = HashingTF(
            inputCol="hashes", outputCol="token_counts", numFeatures=n_features
        )
        assembler = VectorAssembler(
            inputCols=[*numbers, "token_counts"], outputCol="features"
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=PRIOR_EXAMPLES / n_examples, tol=1e-4
        )
        hashed_df = examples.withColumn("hashes", _token_hashes())
        model = estimator.fit(assembler.transform(hashing_tf.transform(hashed_df)))

        weights = model.coefficients.toArray().tolist()
        self.intercept = model.intercept
        self.number_weights = dict(zip(numbers, weights))
        self.token_weights = weights[len(numbers) :]

    def chance(self) -> Column:
        """Return the predicted probability, or the base rate if training saw only one class."""
        if not self.token_weights:
            return F.lit(self.base_rate)
        weights = F.from_json(F.lit(json.dumps(self.token_weights)), "array<double>")

        def get_token_weight(token_hash: Column) -> Column:
            # Matches the feature index that HashingTF assigns to a bigint.
            return weights[F.pmod(F.hash(token_hash), F.lit(len(self.token_weights)))]

        log_odds = F.aggregate(
            _token_hashes(),
            F.lit(self.intercept),
            lambda acc, x: acc + get_token_weight(x),
        ) + sum(F.col(name) * weight for name, weight in self.number_weights.items())
        return 1 / (1 + F.exp(-log_odds))
