import re

import pytest


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail the test if the plan of any checkpointed DataFrame runs Python on the executors."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checked_checkpoint(df):
        assert not re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checked_checkpoint)
