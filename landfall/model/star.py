"""A common interface to the dimensions, whether stored in a lake or derived from raw records."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from landfall.functions.dates import (
    is_date_between,
    leading_date,
    timestamp_literal,
    is_sas_date_between,
)
from landfall.model import dimensions
from landfall.model.labels import CodeBook, Labels, select_lookup_entries
from landfall.model.tables import (
    ARRIVAL_ID,
    ARRIVALS,
    COMPLETE_LOOKUPS,
    DEMOGRAPHICS,
    DIMENSION_LAYER,
    LOOKUPS,
    NEWS,
    PERSONAL,
)
from landfall.operators.joins import narrow_to_keys
from landfall.session import run_concurrently
from landfall.sources.deliveries import Deliveries
from landfall.storage.lake import Lake
from landfall.storage.releases import ReleaseStore
from landfall.storage.table import Table


class Star(ABC):
    """Interface to the nine dimensions. Request only the columns needed to read and shuffle less."""

    @abstractmethod
    def arrivals(self, *columns: str) -> DataFrame:
        """Return the arrival dimension."""

    @abstractmethod
    def personal(self) -> DataFrame:
        """Return the personal (traveller) dimension."""

    @abstractmethod
    def travellers(self, *columns: str) -> DataFrame:
        """Return the ID, `columns` and the personal columns for arrivals with a non-null ID."""

    @abstractmethod
    def news(self, *columns: str) -> DataFrame:
        """Return the news article dimension."""

    @abstractmethod
    def demographics(self) -> DataFrame:
        """Return the city demographics dimension."""

    @property
    @abstractmethod
    def labels(self) -> Labels:
        """The five lookup tables."""

    @abstractmethod
    def focused_on(self, first_day: date, last_day: date) -> "Star":
        """Return a pruned view containing at least the arrivals and articles in the date range."""

    def dimension(self, table: Table) -> DataFrame:
        """Return the given dimension or complete lookup table."""
        if table in LOOKUPS + COMPLETE_LOOKUPS:
            return self.labels.table(table)
        return {
            PERSONAL: self.personal,
            ARRIVALS: self.arrivals,
            NEWS: self.news,
            DEMOGRAPHICS: self.demographics,
        }[table]()


class StoredStar(Star):
    """Dimensions read from a lake, with an optional filter on arrivals."""

    def __init__(self, lake: Lake, arrival_filter: Column | None = None):
        self.lake = lake
        self._focus = arrival_filter

    def arrivals(self, *columns: str) -> DataFrame:
        arrivals_df = self.lake.read(ARRIVALS)
        filtered_df = (
            arrivals_df if self._focus is None else arrivals_df.filter(self._focus)
        )
        return filtered_df.select(list(columns) or "*")

    def personal(self) -> DataFrame:
        return self.lake.read(PERSONAL)

    def travellers(self, *columns: str) -> DataFrame:
        (join_key,) = PERSONAL.key
        arrivals_df = self.arrivals(*_with_arrival_id(columns))
        personal_df = self.personal()
        arrivals_df = arrivals_df.withColumn(
            join_key, dimensions.person_key(col(ARRIVAL_ID))
        )
        if self._focus is not None:
            personal_df = narrow_to_keys(personal_df, col(join_key), arrivals_df)
        return arrivals_df.join(personal_df.hint("merge"), join_key)

    def news(self, *columns: str) -> DataFrame:
        return self.lake.read(NEWS).select(list(columns) or "*")

    def demographics(self) -> DataFrame:
        return self.lake.read(DEMOGRAPHICS)

    @cached_property
    def labels(self) -> Labels:
        return Labels.from_lake(self.lake)

    def focused_on(self, first_day: date, last_day: date) -> "StoredStar":
        return StoredStar(
            self.lake, is_date_between(col("imm_arrival_date"), first_day, last_day)
        )


class RawStar(Star):
    """Dimensions computed lazily from raw records.

    `source` loads a raw table by name: arrivals, articles, city_demographics or code_books.
    """

    def __init__(
        self, source: Callable[[str], DataFrame], labels: Labels | None = None
    ):
        self.source = cache(source)
        self._labels = labels

    @classmethod
    def at(cls, spark: SparkSession, source_root: str) -> "RawStar":
        """Create a view of the raw tables in `source_root`, falling back to its delivered files."""
        return cls(Deliveries(spark, source_root).table)

    def arrivals(self, *columns: str) -> DataFrame:
        return dimensions.build_arrival_dimension(self.source("arrivals"), columns)

    def personal(self) -> DataFrame:
        return dimensions.build_personal_dimension(self.source("arrivals"))

    def travellers(self, *columns: str) -> DataFrame:
        # Deduplication partitions and sorts both sides by ID, so the merge join needs no shuffle.
        personal_df = dimensions.build_personal_with_record_id(self.source("arrivals"))
        return self.arrivals(*_with_arrival_id(columns)).join(
            personal_df.hint("merge"), ARRIVAL_ID
        )

    def news(self, *columns: str) -> DataFrame:
        return dimensions.build_news_dimension(self.source("articles"), columns)

    def demographics(self) -> DataFrame:
        return dimensions.build_demographics_dimension(self.source("city_demographics"))

    @cached_property
    def code_book(self) -> CodeBook:
        """The current edition of the code book."""
        return CodeBook.current(self.source("code_books"))

    @cached_property
    def labels(self) -> Labels:
        return self._labels or Labels.from_book(self.code_book)

    def focused_on(self, first_day: date, last_day: date) -> "RawStar":
        arrivals_df = self.source("arrivals")
        articles_df = self.source("articles")
        arrival_filter = is_sas_date_between("arrdate", first_day, last_day)
        article_filter = is_date_between(
            leading_date("publish_time"), first_day, last_day
        )
        # The filters cannot be pushed below deduplication, since that could change which version
        # is kept. IDs with no version in the date range can still be pruned safely.
        tasks = [
            partial(
                narrow_to_keys,
                arrivals_df,
                dimensions.record_id(),
                arrivals_df.filter(arrival_filter),
            ),
            partial(
                narrow_to_keys,
                articles_df,
                col("cord_uid"),
                articles_df.filter(article_filter),
            ),
            lambda: self.labels,
        ]
        arrivals_df, articles_df, _ = run_concurrently(arrivals_df.sparkSession, tasks)
        return self._with_records(arrivals_df, articles_df)

    def received_before(self, cutoff: datetime) -> "RawStar":
        """Return a view limited to arrivals and articles received strictly before `cutoff`."""
        is_before_cutoff = col("received_at") < timestamp_literal(cutoff)
        return self._with_records(
            self.source("arrivals").filter(is_before_cutoff),
            self.source("articles").filter(is_before_cutoff),
        )

    def source_keys(self, table: Table) -> DataFrame:
        """Return the key of each source row of a dimension, before deduplication."""
        if table in LOOKUPS:
            return select_lookup_entries(self.code_book.entries, table).select(
                *table.key
            )
        if table == DEMOGRAPHICS:
            demographics_df = dimensions.cast_demographics(
                self.source("city_demographics")
            )
            return demographics_df.select(struct("*").alias(*table.key))
        if table == NEWS:
            return dimensions.cast_news(self.source("articles")).select(*table.key)
        return self.source("arrivals").select(dimensions.record_id().alias(*table.key))

    def _with_records(
        self, arrivals_df: DataFrame, articles_df: DataFrame
    ) -> "RawStar":
        overrides = {"arrivals": arrivals_df, "articles": articles_df}
        return RawStar(
            lambda name: overrides[name] if name in overrides else self.source(name),
            self.labels,
        )


def find_lake(spark: SparkSession, root: str) -> Lake | None:
    """Return the lake at `root`, falling back to the currently published release, if any."""
    lake = Lake(spark, root)
    return (
        lake
        if (lake.root / DIMENSION_LAYER).exists()
        else ReleaseStore(spark, root).current()
    )


def open_star(spark: SparkSession, root: str) -> Star:
    """Open the star schema at `root`, which may contain a lake, published releases or raw tables."""
    lake = find_lake(spark, root)
    return StoredStar(lake) if lake else RawStar.at(spark, root)


def _with_arrival_id(columns: tuple[str, ...]) -> tuple[str, ...]:
    return (ARRIVAL_ID, *columns) if columns else ()
