"""Helpers for inspecting a job's physical plans."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    r"|windowspecdefinition\((?:[^,]* (?:ASC|DESC) |specifiedwindowframe)"
)


def plan_of(frame: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written to Parquet inside the `with` block."""
    frames = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        frames.append(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield frames


def assert_plans_scale(*frames: DataFrame) -> None:
    """Assert that no physical plan contains an operator that scales poorly."""
    for frame in frames:
        match = _UNSCALABLE_PLAN_PATTERN.search(plan_of(frame))
        assert not match, match[0]
