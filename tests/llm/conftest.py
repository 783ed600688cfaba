"""Fixtures for the corpus operators. TOKENIZER_DIR must point to the directory containing the tokenizer files."""

import pytest

from barmill.llm.rows import GROUP_ROWS_SETTING
from barmill.operators.lookups import BROADCAST_ROWS_SETTING
from barmill.session import session_settings


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by forcing salting for groups of a few rows and disabling broadcast joins."""
    settings = {
        GROUP_ROWS_SETTING: "3",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        yield
