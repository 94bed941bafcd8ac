from __future__ import annotations

import pytest

from rowprose.operators.joins import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(spark_settings):
    """Disable broadcast joins to simulate a corpus whose tables are all too large to broadcast."""
    spark_settings({BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
