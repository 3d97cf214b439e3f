"""Helpers for comparing DataFrame rows regardless of order and for inspecting query plans."""

import contextlib
import io
import math
import re
from datetime import datetime


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_plain, value))
    return int(value.timestamp() * 1000) if isinstance(value, datetime) else value


def collect_rows(df):
    return [_plain(row) for row in df.toArrow().to_pylist()]


def _row_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def assert_rows(df, expected, tolerance=1e-10):
    actual = sorted(collect_rows(df), key=_row_sort_key)
    expected = sorted(map(_plain, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
            )
            assert (
                is_close or a == b
            ), f"{str(actual_row)[:400]} != {str(expected_row)[:400]}"
    assert len(actual) == len(expected)


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_shuffled_columns(df):
    """Return the input column names of each shuffle (``Exchange`` node) in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df, "formatted")
    )
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
