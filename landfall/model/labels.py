"""Build the code book lookup tables and join them to arrivals to decode coded columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, get, octet_length, split

from landfall.functions.numbers import parse_code
from landfall.model.tables import (
    ALL_PORTS,
    LOOKUPS,
    MODES,
    ORIGIN_NAMES,
    ORIGINS,
    PORTS,
    STATES,
    VISAS,
)
from landfall.operators.dedupe import first_per_key
from landfall.operators.frames import create_literal_df, union_all
from landfall.operators.joins import join_lookup, estimate_df_bytes
from landfall.sources.code_books import (
    LABEL_SEPARATOR,
    extract_block_names,
    parse_entries,
)
from landfall.storage.lake import Lake
from landfall.storage.scratch import materialize
from landfall.storage.table import Table

# Name of the code book format block that populates each lookup table.
LOOKUP_FORMAT_NAMES = {
    ORIGINS: "i94cntyl",
    PORTS: "i94prtl",
    MODES: "i94model",
    STATES: "i94addrl",
    ALL_PORTS: "i94prtl",
    ORIGIN_NAMES: "i94cntyl",
}

# Hardcoded because the code book does not list visa categories.
VISA_CATEGORIES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]

# Worst-case expansion: an entry is at least 5 bytes, and a lookup row adds at most 50 bytes.
_CODE_BOOK_MEMORY_FACTOR = 11


class IncompleteCodeBookError(ValueError):
    """Raised when no code book exists or the latest edition is missing a required block."""


@dataclass(frozen=True)
class CodeBook:
    """The parsed entries of one edition, with an upper bound on the size of any derived lookup."""

    entries: DataFrame
    size_bytes: int

    @classmethod
    def current(
        cls, code_books_df: DataFrame, required_tables: Sequence[Table] = LOOKUPS
    ) -> "CodeBook":
        """Load the latest edition and check that it has the blocks for `required_tables`.

        Ties on issue date go to the highest ID. The edition is parsed once for all lookups.
        """
        latest_edition = (
            code_books_df.orderBy(desc("issued_on"), desc("edition_id"))
            .limit(1)
            .select(
                "edition_id",
                octet_length("content"),
                extract_block_names(col("content")),
            )
            .first()
        )
        if latest_edition is None:
            raise IncompleteCodeBookError("there is no code book")
        edition_id, content_bytes, block_names = latest_edition
        missing = [
            name
            for t, name in LOOKUP_FORMAT_NAMES.items()
            if t in required_tables and name not in block_names
        ]
        if missing:
            raise IncompleteCodeBookError(
                f"code book {edition_id} lacks {', '.join(missing)}"
            )
        entries_df = materialize(
            parse_entries(code_books_df.filter(col("edition_id") == edition_id))
        )
        # The entries come from one row, so coalesce to one partition to avoid a shuffle per lookup.
        return cls(entries_df.coalesce(1), content_bytes * _CODE_BOOK_MEMORY_FACTOR)

    def lookup(self, table: Table) -> DataFrame:
        """Build the given lookup table from this edition."""
        return build_lookup_per_edition(self.entries, table).select(*table.columns)


def select_lookup_entries(entries_df: DataFrame, table: Table) -> DataFrame:
    """Project the eligible entries onto a lookup table's schema, without deduplicating codes.

    Port labels are split into city and state code. The port and origin dimensions require a
    multi-part label, and origins keep only the part after the country name. Neither rule applies
    to the complete lookups.
    """
    if table == VISAS:
        return create_literal_df(
            entries_df.sparkSession, VISA_CATEGORIES, VISAS.columns
        )
    code, label = col("code"), col("label")
    first_part, second_part = (get(split(label, LABEL_SEPARATOR), n) for n in (0, 1))
    exprs = {
        ORIGINS: [parse_code(code), second_part],
        PORTS: [code, first_part, second_part],
        MODES: [parse_code(code).cast("float"), label],
        STATES: [code, label],
        ALL_PORTS: [code, first_part, second_part],
        ORIGIN_NAMES: [parse_code(code), label],
    }[table]
    required_col = exprs[-1] if table in LOOKUPS else exprs[0]
    return entries_df.filter(
        (col("format_name") == LOOKUP_FORMAT_NAMES[table]) & required_col.isNotNull()
    ).select(
        "edition_id",
        "entry_no",
        *[expr.alias(name) for expr, name in zip(exprs, table.columns)],
    )


def build_lookup_per_edition(entries_df: DataFrame, table: Table) -> DataFrame:
    """Build a lookup table per `edition_id`, keeping the first eligible entry for each code."""
    eligible_df = select_lookup_entries(entries_df, table)
    if table == VISAS:
        return eligible_df
    return first_per_key(eligible_df, ["edition_id", *table.key], ["entry_no"]).drop(
        "entry_no"
    )


def code_as_string(table: Table) -> Column:
    """Return a lookup table's code as a string, formatting numeric codes as integers."""
    (key_col,) = table.key
    code = col(key_col)
    return (
        code if table.columns[key_col] == "string" else code.cast("int").cast("string")
    )


@dataclass(frozen=True)
class Labels:
    """The lookup tables, with a per-table size bound that determines the join strategy."""

    table: Callable[[Table], DataFrame]
    size_bytes: int

    @classmethod
    def from_book(cls, code_book: CodeBook) -> "Labels":
        """Build the lookups from one code book edition."""
        return cls(cache(code_book.lookup), code_book.size_bytes)

    @classmethod
    def from_lake(cls, lake: Lake) -> "Labels":
        """Load the lookups stored in a lake."""
        read = cache(lake.read)
        return cls(read, estimate_df_bytes(union_all(map(read, LOOKUPS))))

    def ports(self) -> DataFrame:
        """Return the port lookup as `imm_port`, `port_city` and `port_state_code`."""
        return self.table(PORTS).toDF("imm_port", "port_city", "port_state_code")

    def state_codes(self, output_col: str = "state_code") -> DataFrame:
        """Return the codes in the state lookup as `output_col`."""
        return self.table(STATES).select(col("code_of_imm_address").alias(output_col))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join `df` to a lookup, which must have at most one small row per code book entry."""
        return join_lookup(df, lookup_df, keys, how, self.size_bytes)

    def with_port(self, arrivals_df: DataFrame, how: str = "left") -> DataFrame:
        """Add `port_city` and `port_state_code`."""
        return self.join(arrivals_df, self.ports(), ["imm_port"], how)

    def with_state_name(
        self, df: DataFrame, code_col: str, output_col: str, how: str = "left"
    ) -> DataFrame:
        """Look up the state name for `code_col` and add it as `output_col`."""
        return self.join(
            df, self.table(STATES).toDF(code_col, output_col), [code_col], how
        )

    def with_travel_mode(self, arrivals_df: DataFrame, how: str = "left") -> DataFrame:
        """Add `travel_mode`."""
        modes_df = self.table(MODES).select(
            col("code_of_imm_travel_code").cast("int").alias("imm_model"),
            col("value_of_imm_travel_code").alias("travel_mode"),
        )
        return self.join(arrivals_df, modes_df, ["imm_model"], how)

    def with_visa_category(self, arrivals_df: DataFrame) -> DataFrame:
        """Add `visa_category`."""
        visas_df = self.table(VISAS).toDF("imm_visa", "visa_category")
        return self.join(arrivals_df, visas_df, ["imm_visa"], "left")

    def in_listed_state(self, df: DataFrame, code_col: str) -> DataFrame:
        """Filter to rows whose `code_col` exactly matches a code in the state lookup."""
        return self.join(df, self.state_codes(code_col), [code_col], "left_semi")
