"""Read the raw inputs under a source root from Parquet tables or source files."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from landfall.operators.frames import create_empty_df, to_ddl_schema, union_all
from landfall.operators.joins import join_lookup
from landfall.sources.delimited import DelimitedFormat
from landfall.sources.files import load_code_books, load_files
from landfall.sources.sas import inspect_sas, scan_sas
from landfall.sources.tables import (
    ARRIVAL_FIELDS,
    ARTICLE_FIELDS,
    DEMOGRAPHIC_HEADERS,
    SOURCE_COLUMNS,
)
from landfall.storage.paths import StoragePath
from landfall.storage.scratch import Scratch, materialize

logger = logging.getLogger(__name__)

ARTICLE_FORMAT = DelimitedFormat(
    ",", {name: name for name in ARTICLE_FIELDS}, "cord_uid"
)
DEMOGRAPHICS_FORMAT = DelimitedFormat(";", DEMOGRAPHIC_HEADERS, "City")
_TEXT_FORMATS = {
    "article_files": ARTICLE_FORMAT,
    "demographics_files": DEMOGRAPHICS_FORMAT,
}

# Folder and file name glob for each file source.
SOURCE_FOLDERS = {
    "arrival_files": ("immigration_data", "*.{sas7bdat,SAS7BDAT}"),
    "code_books": ("immigration_data", "*.{sas,SAS}"),
    "article_files": ("news_data", "*.{csv,CSV}"),
    "demographics_files": ("usCitiesDemographics_data", "*.{csv,CSV}"),
}

# The file source that provides each table's records.
FILE_SOURCE_BY_TABLE = {
    "arrivals": "arrival_files",
    "articles": "article_files",
    "city_demographics": "demographics_files",
}

# The function that adds `record_count` and `problem` for each file source that contains records.
INSPECTORS = {
    "arrival_files": inspect_sas,
    "article_files": ARTICLE_FORMAT.inspect,
    "demographics_files": DEMOGRAPHICS_FORMAT.inspect,
}


class MissingSourceError(LookupError):
    """Raised when a source root has neither a table nor a folder for an input."""


class Deliveries:
    """Reader for the raw inputs under a source root.

    An input is read from the Parquet table `<name>.parquet` if it exists. Otherwise, files are
    loaded from the folder listed in `SOURCE_FOLDERS` and records are parsed from them. Decoded SAS
    records are materialized in `scratch` if given, or else retained until the application ends.
    """

    def __init__(
        self, spark: SparkSession, source_root: str, scratch: Scratch | None = None
    ):
        self._spark = spark
        self._keep = scratch.keep if scratch else materialize
        self._root = StoragePath(spark, source_root)

    def table(self, name: str) -> DataFrame:
        """Read a raw input with its declared schema. Records inherit their file's `received_at`."""
        columns = SOURCE_COLUMNS[name]
        parquet_path = self._root / f"{name}.parquet"
        if parquet_path.exists():
            return self._spark.read.schema(to_ddl_schema(columns)).parquet(
                parquet_path.uri
            )
        if name in FILE_SOURCE_BY_TABLE:
            file_timestamps = self.table(FILE_SOURCE_BY_TABLE[name]).select(
                "file_id", "received_at"
            )
            return join_lookup(
                self.from_files(name), file_timestamps, ["file_id"]
            ).select(*columns)
        folder, glob = SOURCE_FOLDERS.get(name, (None, None))
        if folder is None or not (self._root / folder).exists():
            raise MissingSourceError(f"{self._root.uri} holds no {name}")
        load = load_code_books if name == "code_books" else load_files
        return load(self._spark, (self._root / folder).uri, glob)

    def require(self, *names: str) -> None:
        """Raise `MissingSourceError` if any of the named inputs is missing."""
        for name in names:
            self.table(name)

    def table_or_empty(self, name: str) -> DataFrame:
        """Read an optional raw input, returning an empty DataFrame if it is missing."""
        try:
            return self.table(name)
        except MissingSourceError:
            return create_empty_df(self._spark, SOURCE_COLUMNS[name])

    def from_files(self, name: str) -> DataFrame:
        """Read an input from its source files. Parsed records include their `file_id`."""
        match name:
            case "arrivals":
                readable_df = self._scanned_arrivals.filter(isnull("problem"))
                return readable_df.select("file_id", *ARRIVAL_FIELDS)
            case "articles":
                return ARTICLE_FORMAT.read(self.table(FILE_SOURCE_BY_TABLE[name]))
            case "city_demographics":
                return DEMOGRAPHICS_FORMAT.read(self.table(FILE_SOURCE_BY_TABLE[name]))
        return self.table(name)

    def unreadable(self, *source_names: str) -> DataFrame:
        """Return `source_name`, `file_id`, `file_name` and `problem` for each unreadable file."""

        def find_unreadable_files(source_name: str) -> DataFrame:
            text_format = _TEXT_FORMATS.get(source_name)
            files = (
                text_format.with_problem(self.table(source_name))
                if text_format
                else self._scanned_arrivals
            )
            return files.filter(isnotnull("problem")).select(
                lit(source_name).alias("source_name"), "file_id", "file_name", "problem"
            )

        return union_all(
            find_unreadable_files(name) for name in source_names or INSPECTORS
        )

    @cached_property
    def _scanned_arrivals(self) -> DataFrame:
        """Decode the SAS files once, for reuse by two dimensions and the unreadable file list."""
        return self._keep(scan_sas(self.table("arrival_files"), ARRIVAL_FIELDS))


def read_source(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    """Read the named raw input from a source root."""
    return Deliveries(spark, source_root).table(name)


def log_unreadable_files(files: DataFrame) -> None:
    """Log a warning for each unreadable file, fetching one partition at a time to the driver."""
    for file in files.hint("rebalance").toLocalIterator():
        logger.warning("skipped unreadable file %s: %s", file.file_name, file.problem)


def read_arrival_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Read all records from the SAS arrival files, logging and skipping unreadable files."""
    deliveries = Deliveries(spark, source_root)
    log_unreadable_files(deliveries.unreadable("arrival_files"))
    return deliveries.from_files("arrivals")


def read_article_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Read all records from the comma-separated article files as string columns."""
    return Deliveries(spark, source_root).from_files("articles")


def read_demographics_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Read all records from the semicolon-separated city demographics files as string columns."""
    return Deliveries(spark, source_root).from_files("city_demographics")
