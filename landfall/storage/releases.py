"""Publish a whole lake to readers atomically.

Each build is written to its own directory under `releases`. Publishing adds an empty, numbered
marker file under `published` that names the build, so readers see all of the new tables or none.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from landfall.storage.lake import Lake
from landfall.storage.paths import StoragePath


class ReleaseStore:
    """Tracks the builds under one root and which one is currently published."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._builds = StoragePath(spark, root) / "releases"
        self._published = StoragePath(spark, root) / "published"

    def new_name(self) -> str:
        """Generate a unique build name."""
        return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def lake(self, build_name: str) -> Lake:
        """Return the lake for a build, whether or not it is published."""
        return Lake(self._spark, (self._builds / build_name).uri)

    def publish(self, build_name: str) -> None:
        """Make a build the current release. Publishing an older build rolls back to it."""
        markers = self._published.names()
        sequence_number = int(markers[-1].partition("_")[0]) + 1 if markers else 1
        (self._published / f"{sequence_number:010d}_{build_name}").write_text("")

    def current(self) -> Lake | None:
        """Return the most recently published lake, if any."""
        markers = self._published.names()
        return self.lake(markers[-1].partition("_")[2]) if markers else None
