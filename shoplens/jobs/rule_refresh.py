"""Persist daily baskets and refresh their category rules without rereading old user files."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.execution import store
from shoplens.operators.baskets import category_baskets, merge_baskets
from shoplens.operators.rules import MiningThresholds, mine_rules
from shoplens.operators.shop_patterns import MINING_THRESHOLDS
from shoplens.sources.keyed_table import MergeOnReadTable
from shoplens.sources.sinks import write_parquet
from shoplens.sources.versions import get_current_path, publish

_BASKET_KEY = ["user_id", "day"]


class RuleStore:
    """Stores the ``baskets`` of all ingested batches and the ``rules`` mined from them."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._baskets = MergeOnReadTable(spark, f"{root}/baskets", _BASKET_KEY)
        self._rules_folder = f"{root}/rules"

    def is_empty(self) -> bool:
        return not self._baskets.exists()

    def baskets(self) -> DataFrame:
        return self._baskets.read()

    def rules(self) -> DataFrame:
        """Return the rules from the last successful refresh."""
        return self._spark.read.parquet(
            get_current_path(self._spark, self._rules_folder)
        )

    def add(self, facts: DataFrame) -> None:
        """Upsert a batch's baskets. This is idempotent because baskets are sets."""
        baskets = category_baskets(facts)
        if not self.is_empty():
            incoming = store(baskets)
            matched_baskets = self.baskets().join(
                incoming.for_join(), _BASKET_KEY, "left_semi"
            )
            baskets = merge_baskets(matched_baskets.unionByName(incoming.df))
        self._baskets.upsert(baskets)

    def refresh(
        self, thresholds: MiningThresholds = MINING_THRESHOLDS["category"]
    ) -> DataFrame:
        """Mine the stored baskets, and replace the rules once the new ones are fully written."""
        with publish(self._spark, self._rules_folder) as path:
            return write_parquet(mine_rules(self.baskets(), thresholds), path)
