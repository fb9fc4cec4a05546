"""Read delimited text files, resolving columns by name from each file's own header.

Spark's CSV source maps fields by position, uses one header for all files, and cannot read text
stored in a column. This module parses records and fields with regular expressions in the JVM.
Possessive quantifiers keep parsing time linear in the length of the text. Path-based files are
first divided into splits of a few megabytes, each of which is parsed like a small file.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from landfall.sources.files import is_path_based
from landfall.sources.text_ranges import RANGE_BYTES, read_headers, read_record_splits

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class DelimitedFormat:
    """A text format defined by its separator, column-to-header mapping and required header.

    Records end in LF or CRLF, and blank lines are skipped. A double-quoted field may contain
    separators, line breaks and doubled quotes. An unclosed quote extends to the end of the file.
    """

    separator: str
    headers: Mapping[str, str]
    required_header: str
    range_bytes: int = RANGE_BYTES

    def read(self, files: DataFrame) -> DataFrame:
        """Parse records into `file_id` and string columns. Empty and missing fields are null."""
        use_splits = is_path_based(files)
        if use_splits:
            files = read_record_splits(files, self.separator, self.range_bytes)
        # Using a generator (explode) stops Spark from re-parsing the header for each column.
        with_header = files.select(
            "file_id",
            _decode_content().alias("text"),
            explode(array(self._header())).alias("header"),
        )
        positions = [
            array_position("header", header.lower()) for header in self.headers.values()
        ]
        records = (
            with_header.filter(self._is_readable(col("header")))
            .select(
                "file_id", "text", array(positions).cast("array<int>").alias("places")
            )
            .select(
                "file_id",
                "places",
                posexplode(self._records(col("text"))).alias("record_no", "record"),
            )
            .filter(col("record_no") > 0)
        )
        if not use_splits:
            records = records.repartition("file_id", "record_no")
        fields_df = records.select(
            "file_id", "places", self._fields(col("record")).alias("fields")
        )
        output_cols = [
            get("fields", col("places")[index] - 1).alias(name)
            for index, name in enumerate(self.headers)
        ]
        return (
            fields_df.select("file_id", *output_cols)
            .withColumns({name: _unquote_field(col(name)) for name in self.headers})
            .replace("", None, list(self.headers))
        )

    def inspect(self, files: DataFrame) -> DataFrame:
        """Add `record_count` for readable files and `problem` for unreadable ones."""
        record_count = when(
            isnull("problem"), size(self._records(_decode_content())) - 1
        ).cast("bigint")
        if not is_path_based(files):
            return self.with_problem(files).withColumn("record_count", record_count)
        splits = self.with_problem(
            read_record_splits(files, self.separator, self.range_bytes)
        )
        aggregations = F.max("problem").alias("problem"), F.sum(record_count).alias(
            "record_count"
        )
        return files.join(splits.groupBy("file_id").agg(*aggregations), "file_id")

    def with_problem(self, files: DataFrame) -> DataFrame:
        """Add `problem` for unreadable files. For path-based files, only the header is read."""
        if is_path_based(files):
            headers = self.with_problem(read_headers(files, self.separator))
            return files.join(headers.drop("content"), "file_id")
        is_header_missing = ~self._is_readable(self._header())
        problem = when(is_header_missing, f"the header lacks {self.required_header}")
        return files.withColumn("problem", problem)

    def _field_pattern(self) -> str:
        quoted_part = r'(?:"(?:[^"]++|"")*+"?+)?+'
        unquoted_part = rf"(?:[^{re.escape(self.separator)}\r\n]++|\r(?!\n))*+"
        return quoted_part + unquoted_part

    def _record_pattern(self) -> str:
        field = self._field_pattern()
        return rf"(?!\r?\n|\z){field}(?:{re.escape(self.separator)}{field})*+"

    def _records(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self._record_pattern()), 0)

    def _fields(self, record: Column) -> Column:
        pattern = f"{re.escape(self.separator)}({self._field_pattern()})"
        return regexp_extract_all(concat(lit(self.separator), record), lit(pattern), 1)

    def _header(self) -> Column:
        first_record = regexp_extract(_decode_content(), self._record_pattern(), 0)
        return transform(
            self._fields(first_record), lambda name: lower(_unquote_field(name))
        )

    def _is_readable(self, header: Column) -> Column:
        return array_contains(header, self.required_header.lower())


def _decode_content() -> Column:
    return expr(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM CAST(content AS string))")


def _unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = regexp_replace(field, r'\A"|"("?)', "$1")
    return when(field.startswith('"'), stripped).otherwise(field)
