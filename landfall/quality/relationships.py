"""Cross-table checks for referential integrity and fact table grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.dates import explode_date_range
from landfall.model.labels import code_as_string
from landfall.model.notifications import (
    DEFAULT_RULES,
    NotificationRules,
    select_recipients,
)
from landfall.model.star import Star, StoredStar, open_star
from landfall.model.tables import (
    ARRIVALS,
    DEMOGRAPHICS,
    LOOKUPS,
    MODES,
    NEWS,
    NOTIFICATIONS,
    ORIGINS,
    PORTS,
    STATES,
    VISAS,
)
from landfall.operators.frames import create_literal_df, union_all, value_counts
from landfall.operators.joins import join_lookup
from landfall.plans.build import get_or_build_lake
from landfall.storage.lake import Lake
from landfall.storage.scratch import materialize
from landfall.storage.table import Table

# Maps each dimension's foreign key columns to the lookup tables they reference.
FOREIGN_KEYS = {
    ARRIVALS: {
        "imm_cntyl": ORIGINS,
        "imm_visa": VISAS,
        "imm_port": PORTS,
        "imm_model": MODES,
        "imm_address": STATES,
    },
    DEMOGRAPHICS: {"cidemo_state_code": STATES},
    PORTS: {"value_of_alias_imm_destination_city": STATES},
}


def foreign_key_report(star: Star) -> DataFrame:
    """Count total rows, null rows, orphan rows and distinct orphan values for each foreign key.

    Each dimension is scanned once, and only its distinct codes are joined to the lookup tables.
    """

    def count_key_values(table: Table) -> DataFrame:
        columns = FOREIGN_KEYS[table]
        dimension_df = (
            star.arrivals(*columns) if table == ARRIVALS else star.dimension(table)
        )
        return value_counts(dimension_df.select(*columns))

    def select_lookup_codes(column: str, lookup: Table) -> DataFrame:
        return star.dimension(lookup).select(
            lit(column).alias("column_name"),
            code_as_string(lookup).alias("code_value"),
            lit(True).alias("listed"),
        )

    relations = {
        name: lookup for keys in FOREIGN_KEYS.values() for name, lookup in keys.items()
    }
    key_counts = union_all(map(count_key_values, FOREIGN_KEYS))
    lookup_codes = union_all(
        select_lookup_codes(*relation) for relation in relations.items()
    )
    key_names_df = create_literal_df(
        key_counts.sparkSession, zip(relations), {"column_name": "string"}
    )
    row_count = col("row_count")
    is_orphan = isnotnull("code_value") & isnull("listed")
    return (
        union_all(
            [
                key_counts.join(lookup_codes, ["column_name", "code_value"], "left"),
                key_names_df,
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            F.sum(when(isnull("code_value"), row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
        .fillna(0)
    )


def fact_grain_report(
    lake: Lake, rules: NotificationRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the stored fact table with the stored dimensions for each day in the window.

    The expected row count is a product of counts, which avoids repeating the joins being validated.
    """
    star = StoredStar(lake)
    date_col = "news_publish_time"
    fact_df = lake.read(NOTIFICATIONS).filter(rules.in_window(date_col))
    city = struct(*DEMOGRAPHICS.columns)
    cities = (
        star.demographics()
        .select(city.alias("city"), lit(True).alias("known"))
        .distinct()
    )
    observed_counts = (
        join_lookup(
            fact_df.withColumn("city", city), materialize(cities), ["city"], "left"
        )
        .groupBy(date_col, *NOTIFICATIONS.key)
        .agg(
            count("*").alias("observed_rows"),
            count_if(isnull("known")).alias("orphan_rows"),
        )
        .withColumn("repeated_keys", (col("observed_rows") > 1).cast("bigint"))
        .drop(*NOTIFICATIONS.key)
    )
    daily_dfs = [
        lake.spark.range(1).select(
            explode_date_range(rules.first_day, rules.last_day).alias(date_col)
        ),
        observed_counts,
        select_recipients(star.arrivals(), star, rules).select(date_col, "city_rows"),
        star.news()
        .filter(rules.takes_article())
        .select(date_col, lit(1).alias("articles")),
    ]
    metric_cols = [
        "observed_rows",
        "repeated_keys",
        "orphan_rows",
        "city_rows",
        "articles",
    ]
    expected_rows = col("city_rows") * col("articles")
    is_clean = (col("repeated_keys") == 0) & (col("orphan_rows") == 0)
    return (
        union_all(daily_dfs)
        .groupBy(date_col)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metric_cols])
        .select(
            date_col,
            "observed_rows",
            expected_rows.alias("expected_rows"),
            "repeated_keys",
            "orphan_rows",
            ((col("observed_rows") == expected_rows) & is_clean).alias("passed"),
        )
    )


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Check the dimensions for foreign key values missing from their lookup tables."""
    return foreign_key_report(open_star(spark, root))


def check_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    """Check the stored fact table's grain and row counts against the stored dimensions."""
    tables = (ARRIVALS, NEWS, DEMOGRAPHICS, *LOOKUPS, NOTIFICATIONS)
    return fact_grain_report(get_or_build_lake(spark, root, *tables))
