"""Update stored tables incrementally, without a full rebuild."""

import datetime as dt
import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, year

from barmill.functions.sql import quote
from barmill.operators.bars import select_complete_bars, with_date
from barmill.operators.continuation import STATE, compute_indicators_incrementally
from barmill.operators.indicators import (
    DEFAULT_FEATURES,
    FeatureSpec,
    curated_indicators,
)
from barmill.operators.revisions import as_current_bars, fold_current_bars
from barmill.operators.series import Series, bar_series
from barmill.operators.spreading import (
    tune_scan_and_shuffle_partitions,
    tune_window_partitions,
)
from barmill.sources.files import read_text, write_text
from barmill.sources.versioned import MergeSpec, VersionedTable

_TAIL_PARTITION = "tail"


class OutOfOrderError(ValueError):
    """Raised when a new bar predates the latest stored bar of its series. Adding it requires a full rebuild."""


@dataclass(frozen=True)
class IncrementalFeatureTable:
    """An incrementally updated feature table whose values match a full rebuild.

    The ``tail`` partition holds each symbol's most recent bars and their moving average state. An update reads and
    overwrites only that partition, and appends a new partition for the finalised rows.
    """

    table: VersionedTable
    spec: FeatureSpec = DEFAULT_FEATURES

    def read(self) -> DataFrame:
        """Return all feature rows, without the internal state column."""
        return self.table.read().drop(STATE)

    def update(self, raw_bars: DataFrame) -> None:
        """Append bars newer than the stored history, skipping any that are already stored."""
        base_version = self.table.current()
        series = bar_series(raw_bars)
        bars = with_date(select_complete_bars(raw_bars), series.time)
        tail = None
        spark = self.table.spark
        spec_path = f"{self.table.root}/_spec.json"
        spec_json = json.dumps(asdict(self.spec))
        if not base_version.number:
            write_text(spark, spec_path, spec_json)
        elif (stored_spec_json := read_text(spark, spec_path)) != spec_json:
            raise ValueError(
                f"{self.table.root} was built with {stored_spec_json}; other settings need a rebuild"
            )
        else:
            tail = self.table.read([_TAIL_PARTITION])
            bars = self._after_tail(bars, tail, series)
        features = compute_indicators_incrementally(
            tail, bars, [*curated_indicators(), *self.spec.indicators()], series
        )
        partition = expr(
            f"IF({STATE} IS NULL, 'update-{base_version.number + 1}', '{_TAIL_PARTITION}')"
        )
        with tune_window_partitions(features):
            self.table.replace_partitions(features, partition, base_version)

    def _after_tail(
        self, bars: DataFrame, tail: DataFrame, series: Series
    ) -> DataFrame:
        time_col = quote(series.time)
        join_keys = [*series.keys, series.time]
        watermarks = tail.filter(f"{STATE}.is_last").selectExpr(
            *series.keys, f"{time_col} AS _stored_until"
        )
        if series.keys:
            bars_with_watermark = bars.join(watermarks, list(series.keys), "left")
        else:
            bars_with_watermark = bars.withColumn("_stored_until", watermarks.scalar())
        overlapping_bars = bars_with_watermark.filter(
            f"{time_col} <= _stored_until"
        ).select(*join_keys)
        with tune_scan_and_shuffle_partitions(overlapping_bars):
            has_overlap = not overlapping_bars.isEmpty()
        # Scan the full history only if the update has bars at or before the high watermark.
        if has_overlap:
            late_bars = overlapping_bars.join(self.table.read(), join_keys, "left_anti")
            with tune_scan_and_shuffle_partitions(late_bars):
                late_bar = late_bars.first()
            if late_bar:
                raise OutOfOrderError(
                    f"later bars are stored, but not {late_bar.asDict()}"
                )
        return bars_with_watermark.filter(
            f"_stored_until IS NULL OR {time_col} > _stored_until"
        ).selectExpr(*map(quote, bars.columns))


def upsert_delivery(
    deliveries: DataFrame, table: VersionedTable, run_date: dt.date
) -> None:
    """Upsert one run's delivery into the current bars table, rewriting only the affected month partitions.

    Each bar keeps the values from its latest delivery. Upserts are idempotent and can be applied in any order.
    """
    if any(not re.fullmatch(r"-?\d+-\d\d", name) for name in table.current().folders):
        raise ValueError(
            f"{table.root} is not partitioned by month; merge its deliveries into a new table"
        )
    delivery = as_current_bars(deliveries.filter(col("run_date") == run_date))
    month = format_string("%d-%02d", year("date"), F.month("date"))
    table.merge(delivery, MergeSpec(month, fold_current_bars))
