"""Parse SAS label files (named blocks of `code = 'label'` lines) with Spark expressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    zip_with,
)

from landfall.sources.deliveries import read_source

# Quoted strings cannot span lines, so an unmatched apostrophe cannot consume later entries.
_QUOTED_PATTERN = r"'[^'\n]*+'"
_QUOTED_OR_COMMENT_PATTERN = rf"(?s)({_QUOTED_PATTERN})|/\*.*?\*/"
_BLOCK_PATTERN = rf"(?i)\bvalue\s++\$?(\w++)(?:[^;']++|{_QUOTED_PATTERN}|')*+(?=;)"
_BLOCK_HEADER_PATTERN = r"(?i)\Avalue\s++\$?\w++[^\n]*+"
_ENTRY_PATTERN = (
    rf"\A\s*+((?:{_QUOTED_PATTERN})++|[^'=]++)\s*+=\s*+((?:{_QUOTED_PATTERN})++)\s*+\z"
)

LABEL_SEPARATOR = ", "


def extract_block_names(content: Column) -> Column:
    """Return the lowercase names of a code book's complete blocks."""
    names = regexp_extract_all(_strip_comments(content), lit(_BLOCK_PATTERN), 1)
    return transform(names, lambda name: lower(name))


def parse_entries(code_books: DataFrame) -> DataFrame:
    """Return one row per entry, numbered from 1 within its edition. Duplicate codes are kept.

    Tabs and comments are removed first. A block runs from `value name` to the first unquoted
    semicolon, and lines that are not entries are skipped. Apostrophes and surrounding spaces
    are stripped from codes and labels.
    """
    content = col("content")

    def extract_block_entries(name: Column, block: Column) -> Column:
        lines = split(regexp_replace(block, _BLOCK_HEADER_PATTERN, ""), "\n")
        return transform(
            F.filter(lines, lambda line: line.rlike(_ENTRY_PATTERN)),
            lambda line: struct(name.alias("format_name"), line.alias("line")),
        )

    def extract_entry_field(group: int) -> Column:
        return trim(
            replace(regexp_extract("entry.line", _ENTRY_PATTERN, group), lit("'"))
        )

    blocks = regexp_extract_all(_strip_comments(content), lit(_BLOCK_PATTERN), 0)
    entries = flatten(
        zip_with(extract_block_names(content), blocks, extract_block_entries)
    )
    return code_books.select(
        "edition_id", posexplode(entries).alias("position", "entry")
    ).select(
        "edition_id",
        (col("position") + 1).alias("entry_no"),
        "entry.format_name",
        extract_entry_field(1).alias("code"),
        extract_entry_field(2).alias("label"),
    )


def split_labels(entries: DataFrame) -> DataFrame:
    """Explode compound labels into one row per part after the first, e.g. 'ST' in 'CITY, ST'."""
    label_parts = split("label", LABEL_SEPARATOR)
    return (
        entries.select("*", posexplode(label_parts).alias("position", "piece"))
        .filter(col("position") > 0)
        .select(
            "edition_id",
            "entry_no",
            (col("position") + 1).alias("piece_no"),
            "format_name",
            "code",
            label_parts[0].alias("first_piece"),
            "piece",
        )
    )


def code_book_entries(spark: SparkSession, source_root: str) -> DataFrame:
    """Return the codes and labels from all code book editions."""
    return parse_entries(read_source(spark, source_root, "code_books"))


def code_book_label_pieces(spark: SparkSession, source_root: str) -> DataFrame:
    """Return the parts of the compound labels from all code book editions."""
    return split_labels(code_book_entries(spark, source_root))


def _strip_comments(content: Column) -> Column:
    return regexp_replace(replace(content, lit("\t")), _QUOTED_OR_COMMENT_PATTERN, "$1")
