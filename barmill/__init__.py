"""Market data curation, features and quality checks on Apache Spark."""

from barmill.operators import indicators
from barmill.operators.indicators import FeatureSpec
from barmill.operators.series import (
    DAILY,
    INTRADAY,
    TRADES,
    Indicator,
    Series,
    add_indicators,
)
from barmill.plans.curate import curate
from barmill.plans.daily_run import Lake, run_daily
from barmill.plans.features import add_features
from barmill.quality import rules
from barmill.quality.evaluation import evaluate
from barmill.quality.store import QualityStore
from barmill.session import get_session
from barmill.sources.versioned import read_table

__all__ = [
    "DAILY",
    "INTRADAY",
    "TRADES",
    "FeatureSpec",
    "Indicator",
    "Lake",
    "QualityStore",
    "Series",
    "add_features",
    "add_indicators",
    "curate",
    "evaluate",
    "get_session",
    "indicators",
    "read_table",
    "rules",
    "run_daily",
]
