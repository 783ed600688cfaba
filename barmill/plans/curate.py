"""Build the curated table from raw bars."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators.bars import select_complete_bars, deduplicate_bars
from barmill.operators.frames import FRAME_SERIES, flatten_frames
from barmill.operators.indicators import curated_indicators
from barmill.operators.series import add_indicators
from barmill.operators.spreading import tune_window_partitions
from barmill.sources.raw_files import read_raw_files
from barmill.sources.versioned import VersionedTable


def curate(raw_bars: DataFrame) -> DataFrame:
    """Drop duplicate and incomplete bars, and add ``rsi`` and ``ema_20``. Other columns pass through."""
    return add_indicators(select_complete_bars(raw_bars), *curated_indicators())


def write_curated(curated: DataFrame, table: VersionedTable) -> VersionedTable:
    """Overwrite ``table`` with curated bars, tuning the partition count to the input size."""
    with tune_window_partitions(curated):
        return table.replace(curated)


def curate_files(
    spark: SparkSession, raw_path: str, curated_path: str, symbol: str | None = None
) -> VersionedTable:
    """Curate raw files and overwrite the curated table. On failure, the previous version remains readable.

    ``raw_path`` should hold one snapshot, since snapshots overlap. ``symbol`` is the default for files without one.
    """
    # Check completeness per file; otherwise a column present in only some files would drop all rows from the others.
    bars = deduplicate_bars(read_raw_files(spark, raw_path, symbol, complete_only=True))
    return write_curated(
        add_indicators(bars, *curated_indicators()), VersionedTable(spark, curated_path)
    )


def curate_frames(
    frames: DataFrame, curated_path: str, skipped_path: str
) -> VersionedTable:
    """Curate each downloaded frame as a separate series, and record unreadable frames with their skip reason."""
    spark = frames.sparkSession
    bars, skipped = flatten_frames(frames)
    VersionedTable(spark, skipped_path).replace(skipped)
    return VersionedTable(spark, curated_path).replace(
        add_indicators(bars, *curated_indicators(), series=FRAME_SERIES)
    )
