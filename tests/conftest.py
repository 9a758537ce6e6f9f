import pytest

from shoplens.session import build_session

pytest.register_assert_rewrite("tests.support")

# On tiny test tables, the JVM's optimising JIT compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shoplens-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
