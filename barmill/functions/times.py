"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_micros`` and similar functions convert through the session time zone, which shifts
timestamps in a daylight-saving gap. These expressions use only intervals, so they are independent of time zone.
"""

import re

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def bar_seconds(bar_size: str) -> int:
    """Convert a bar size such as ``1s``, ``5m``, ``1h`` or ``1d`` to seconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([smhd])", bar_size)
    seconds = int(match[1]) * _UNIT_SECONDS[match[2]] if match else 0
    if not 0 < seconds <= _UNIT_SECONDS["d"]:
        raise ValueError(
            f"a bar size looks like 1s, 5m or 1h and is at most 1d, not {bar_size!r}"
        )
    return seconds


def floor_time(timestamp: str, bar_size: str) -> str:
    """Return SQL that floors ``timestamp`` to the start of its time bucket. Buckets are aligned to midnight."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    interval = f"INTERVAL '{bar_seconds(bar_size)}' SECOND"
    return f"({midnight} + {interval} * (({timestamp} - {midnight}) DIV {interval}))"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV {MICROSECOND})"


def to_micros(timestamp: str) -> str:
    """Return SQL that converts a timestamp or date to epoch microseconds."""
    return micros_between(EPOCH, f"CAST({timestamp} AS TIMESTAMP_NTZ)")


def from_micros(micros: str | int) -> str:
    """Return SQL that converts epoch microseconds to a timestamp."""
    return f"({EPOCH} + {MICROSECOND} * ({micros}))"


def from_nanos(nanos: str) -> str:
    """Return SQL that converts epoch nanoseconds to a timestamp, floored to the microsecond."""
    return from_micros(f"{nanos} DIV 1000 - IF({nanos} % 1000 < 0, 1, 0)")
