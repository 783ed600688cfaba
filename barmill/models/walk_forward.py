"""Walk-forward validation of a return model, refitted monthly and evaluated out of sample."""

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from barmill.functions.sql import double
from barmill.models.linear import Moments, compute_moments_by_group
from barmill.operators.indicators import momentum, next_return
from barmill.operators.series import add_indicators
from barmill.sources.tables import create_local_df


def run_walk_forward(
    bars: DataFrame, year: int, windows: Sequence[int] = (5, 10, 20), limit: float = 0.5
) -> DataFrame:
    """For each month of ``year``, regress the next return on momentum using all data available at the month's start.

    Bars are excluded if any feature or the target is null or exceeds ``limit`` in absolute value. Returns each
    month's model and its ``rmse`` on that month, all from a single pass over the bars.
    """
    features = momentum(windows).outputs
    columns = [*features, "next_return"]
    indicators_df = add_indicators(bars, momentum(windows), next_return("date"))
    examples = indicators_df.filter(
        " AND ".join(f"abs({column}) <= {double(limit)}" for column in columns)
    )

    def month_bucket_expr(date_col: str) -> str:
        return f"CASE WHEN year({date_col}) < {year} THEN 0 WHEN year({date_col}) > {year} THEN 13 ELSE month({date_col}) END"

    moments_by_group = compute_moments_by_group(
        examples,
        columns,
        f"struct({month_bucket_expr('date')} AS dated, {month_bucket_expr('next_time')} AS known)",
    )
    empty_moments = Moments.of_nothing(columns)
    rows = []
    for month in range(1, 13):
        train = sum(
            (moments for key, moments in moments_by_group.items() if key.known < month),
            empty_moments,
        )
        test = sum(
            (
                moments
                for key, moments in moments_by_group.items()
                if key.dated == month
            ),
            empty_moments,
        )
        model = train.fit(features, "next_return")
        weights = (
            [model.intercept, *model.coefficients.values()]
            if model
            else [None] * len(columns)
        )
        rows.append(
            [
                dt.date(year, month, 1),
                train.count,
                test.count,
                *weights,
                test.rmse(model, "next_return"),
            ]
        )

    float_fields = dict.fromkeys(
        ["intercept", *(f"coef_{window}" for window in windows), "rmse"], pa.float64()
    )
    schema = pa.schema(
        {
            "month_start": pa.date32(),
            "train_count": pa.int64(),
            "test_count": pa.int64(),
            **float_fields,
        }
    )
    return create_local_df(bars.sparkSession, rows, schema)
