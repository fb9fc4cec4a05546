"""Monthly refresh of code labels, with a change log for each code book edition."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct, when

from landfall.model.editions import get_previous_editions
from landfall.model.labels import CodeBook, IncompleteCodeBookError
from landfall.model.tables import COMPLETE_LOOKUPS, LOOKUP_LAYER, LOOKUPS
from landfall.operators.dedupe import first_per_key
from landfall.session import run_concurrently
from landfall.sources.code_books import parse_entries
from landfall.sources.deliveries import read_source
from landfall.storage.lake import Lake, Rewrite
from landfall.storage.scratch import Scratch
from landfall.storage.table import Table

logger = logging.getLogger(__name__)

_LABEL_KEY = {"edition_id": "bigint", "format_name": "string", "code": "string"}
CURRENT_LABELS = Table(
    LOOKUP_LAYER,
    "code_labels",
    _LABEL_KEY | {"label": "string"},
    key=["format_name", "code"],
)
LABEL_CHANGES = Table(
    "reports",
    "label_changes",
    _LABEL_KEY
    | {"change_type": "string", "old_label": "string", "new_label": "string"},
    key=list(_LABEL_KEY),
)


def label_changes(labels: DataFrame, previous_editions: DataFrame) -> DataFrame:
    """Return the codes added, removed or relabelled in each edition since the previous one."""
    previous_labels = (
        labels.withColumnsRenamed({"edition_id": "previous_id", "label": "old_label"})
        .join(previous_editions, "previous_id")
        .drop("previous_id")
    )
    change_type = (
        when(isnull("old_label"), "added")
        .when(isnull("new_label"), "removed")
        .otherwise("relabelled")
    )
    return (
        previous_labels.join(
            labels.withColumnRenamed("label", "new_label"), list(_LABEL_KEY), "full"
        )
        .filter(~col("old_label").eqNullSafe(col("new_label")))
        .withColumn("change_type", change_type)
    )


def update_lookups(book: CodeBook, lake: Lake) -> None:
    """Rewrite all lookup tables from `book`. Each stays readable even if the job is interrupted."""
    rewrites = [
        Rewrite(table, book.lookup(table)) for table in LOOKUPS + COMPLETE_LOOKUPS
    ]
    run_concurrently(
        lake.spark, [partial(lake.update, rewrite) for rewrite in rewrites]
    )


def refresh_labels(code_books: DataFrame, lake: Lake) -> None:
    """Store the latest edition's lookups and labels from all blocks, plus the full change log.

    If that edition lacks a block that the lookups require, its changes are still recorded, but a
    warning is logged and the lookup tables are left unchanged.
    """
    try:
        update_lookups(CodeBook.current(code_books), lake)
    except IncompleteCodeBookError as error:
        logger.warning("the lookups are not refreshed: %s", error)
    deduped_entries = first_per_key(
        parse_entries(code_books), list(_LABEL_KEY), ["entry_no"]
    )
    latest_edition_id = code_books.agg(
        max_by("edition_id", struct("issued_on", "edition_id"))
    ).scalar()
    with Scratch(lake.spark) as scratch:
        labels = scratch.keep(deduped_entries.drop("entry_no"))
        lake.update(
            Rewrite(
                CURRENT_LABELS, labels.filter(col("edition_id") == latest_edition_id)
            ),
            Rewrite(
                LABEL_CHANGES, label_changes(labels, get_previous_editions(code_books))
            ),
        )


def labels_monthly_refresh(
    spark: SparkSession, source_root: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the stored labels from all editions of the code book, and return the change log."""
    lake = Lake(spark, lake_root)
    refresh_labels(read_source(spark, source_root, "code_books"), lake)
    return lake.read(LABEL_CHANGES)
