"""Code book edition history, ordered by issue date and then edition ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, struct

from landfall.operators.timelines import Timeline, build_cumulative_timeline


def build_edition_timeline(code_books_df: DataFrame) -> Timeline:
    """Build a timeline of the edition in effect on each date, exposed as `in_force.edition_id`."""
    editions_df = code_books_df.select(
        col("issued_on").alias("day"),
        struct("issued_on", "edition_id").alias("in_force"),
    )
    return build_cumulative_timeline(editions_df, {"in_force": F.max})


def get_previous_editions(code_books_df: DataFrame) -> DataFrame:
    """Return each `edition_id` with its predecessor as `previous_id` (null for the first)."""
    same_day_previous_id = lag("edition_id").over(
        Window.partitionBy("issued_on").orderBy("edition_id")
    )
    editions_df = build_edition_timeline(code_books_df).as_of(
        code_books_df.select("edition_id", "issued_on"),
        date_sub("issued_on", 1),
        day_before=col("in_force.edition_id"),
    )
    return editions_df.select(
        "edition_id", coalesce(same_day_previous_id, "day_before").alias("previous_id")
    )
