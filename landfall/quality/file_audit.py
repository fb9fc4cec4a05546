"""Audit source files before a build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from landfall.operators.frames import union_all
from landfall.operators.joins import join_salting_hot_keys
from landfall.sources.deliveries import INSPECTORS, Deliveries
from landfall.sources.files import with_digest
from landfall.storage.scratch import materialize


def audit_files(deliveries: Deliveries) -> DataFrame:
    """Return each file's status and record count, and flag duplicate files.

    For a duplicate, `copy_of` is the lowest `file_id` with the same content. Duplicates are
    detected by digest, so file content is never shuffled.
    """

    def inspect_source(source_name: str) -> DataFrame:
        files = with_digest(deliveries.table(source_name))
        return INSPECTORS[source_name](files).select(
            lit(source_name).alias("source_name"),
            "file_id",
            "file_name",
            "record_count",
            "digest",
        )

    files = materialize(union_all(map(inspect_source, INSPECTORS)))
    join_keys = ["source_name", "digest"]
    digest_stats = files.groupBy(join_keys).agg(
        F.min("file_id").alias("first_id"), count("*").alias("copies")
    )
    record_count = col("record_count")
    status = (
        when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return join_salting_hot_keys(files, digest_stats, join_keys, size="copies").select(
        "source_name",
        "file_id",
        "file_name",
        status.alias("status"),
        record_count,
        nullif("first_id", "file_id").alias("copy_of"),
    )


def source_file_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Report readability, record counts and duplicates for the files under a source root."""
    return audit_files(Deliveries(spark, source_root))
