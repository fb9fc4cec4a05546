"""Table definitions: schema, key and partitioning."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from landfall.operators.frames import to_ddl_schema

VERSION_COLUMN = "received_at"
BATCH_COLUMN = "batch"
INSERTED_COLUMN = "inserted"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_replacement() -> Column:
    """Match pending versions that may replace an existing row: any not flagged as inserted."""
    return ~col(INSERTED_COLUMN).eqNullSafe(True)


@dataclass(frozen=True)
class Table:
    """A Parquet table at `<lake>/<layer>/<name>`. Partition columns are integers or dates."""

    layer: str
    name: str
    columns: dict[str, str] = field(compare=False)
    key: Sequence[str] = field(default=(), compare=False)
    partition_by: Sequence[str] = field(default=(), compare=False)

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl_schema(self.columns)

    @property
    def versioned(self) -> "Table":
        """This table with a `received_at` column, which is null for rows written without it."""
        return replace(self, columns=self.columns | {VERSION_COLUMN: "timestamp_ntz"})

    @property
    def pending(self) -> "Table":
        """The table of newer row versions awaiting compaction, partitioned by batch.

        It is nested in this table's directory, so overwriting this table deletes it. A version is
        flagged `inserted` if its key was not already in the table.
        """
        columns = self.versioned.columns | {
            INSERTED_COLUMN: "boolean",
            BATCH_COLUMN: "int",
        }
        return Table(
            f"{self.layer}/{self.name}/_pending",
            "versions",
            columns,
            self.key,
            [BATCH_COLUMN],
        )

    def partition(self, *values: object) -> str:
        """Return the relative path of a partition, such as 'imm_year=2016/imm_month=4'."""
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def partition_of(self, row: Column | None = None) -> Column:
        """Return the partition path of each row, or of a struct with the table's columns."""
        segments = []
        for name in self.partition_by:
            value = col(name) if row is None else row[name]
            value_str = coalesce(value.cast("string"), lit(_NULL_PARTITION))
            segments.append(concat(lit(f"{name}="), value_str))
        return concat_ws("/", *segments)

    def within(self, partitions: Collection[str]) -> Column:
        """Return a filter for rows in the given partitions. Scans prune all other partitions."""
        return self.partition_of().isin(list(partitions))
