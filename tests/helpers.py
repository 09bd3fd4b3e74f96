"""Helpers for building stored-response rows and comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

from fjordlens.sources.tables import RAW_COLUMNS

RAW_SCHEMA = ("id bigint, endpoint_name string, endpoint_path string, instrument_id int, kpi_name string, "
              "fetch_timestamp timestamp, success boolean, error_message string, raw_data string, "
              "request_params map<string,string>")


def ts(text: str) -> datetime:
    """A UTC timestamp from ``YYYY-MM-DD[ HH:MM]`` text."""
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


class Responses:
    """Builds a stored-response table one response at a time."""

    def __init__(self):
        self.rows = []

    def add(self, endpoint: str, payload, when: str, instrument: int | None = None, success: bool = True,
            kpi_name: str | None = None, params: dict | None = None, error: str | None = None):
        raw = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
        self.rows.append((len(self.rows) + 1, endpoint, "/" + endpoint, instrument, kpi_name, ts(when),
                          success, error, raw if success else None, params))
        return self

    def frame(self, spark):
        return spark.createDataFrame(self.rows, RAW_SCHEMA).select(*RAW_COLUMNS)


def prices_payload(bars: list[tuple[str, float]]) -> dict:
    return {"stockPricesList": [{"d": d, "o": c, "h": c, "l": c, "c": c, "v": 100} for d, c in bars]}


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    try:
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    except (TypeError, ValueError):
        return a == b


def rows_equal(left: list[tuple], right: list[tuple], tol=1e-6) -> tuple[bool, str]:
    if len(left) != len(right):
        return False, f"row counts {len(left)} != {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        if len(x) != len(y) or not all(close(a, b, tol) for a, b in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
