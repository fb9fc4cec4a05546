"""Reports on entries by state and travel mode, and on onward travel between states."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_date, year

from landfall.model.labels import Labels
from landfall.model.star import open_star
from landfall.model.tables import LOOKUPS, NOTIFICATIONS
from landfall.operators.earliest_reach import compute_earliest_arrival
from landfall.operators.page_rank import page_rank
from landfall.plans.build import get_or_build_lake


def modes_by_state_and_day(notifications: DataFrame, labels: Labels) -> DataFrame:
    """Return the distinct travel modes of notified travellers by port state and day."""
    date_cols = ["news_publish_time", "imm_year", "imm_month"]
    state_code_col = "value_of_alias_imm_destination_city"
    codes = notifications.select(*date_cols, "imm_model", state_code_col)
    decoded = labels.with_state_name(
        codes, state_code_col, "value_of_imm_address", "inner"
    )
    return (
        labels.with_travel_mode(decoded, "inner")
        .withColumnRenamed("travel_mode", "value_of_imm_travel_code")
        .select(*date_cols, "value_of_imm_travel_code", "value_of_imm_address")
        .distinct()
    )


def spread_by_travel_mode(spark: SparkSession, root: str) -> DataFrame:
    """Report travel modes by state and publication date from the stored fact and lookup tables."""
    lake = get_or_build_lake(spark, root, NOTIFICATIONS, *LOOKUPS)
    return modes_by_state_and_day(lake.read(NOTIFICATIONS), Labels.from_lake(lake))


def count_daily_entries(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Count daily entries by state and travel mode, with a rolling 7-day total."""
    daily_counts = (
        labels.with_port(arrivals.filter(isnotnull("imm_arrival_date")), "inner")
        .groupBy(
            "imm_arrival_date", col("port_state_code").alias("state_code"), "imm_model"
        )
        .agg(count("*").alias("travellers"))
    )
    decoded = labels.with_state_name(daily_counts, "state_code", "state_name", "inner")
    rolling_window = (
        Window.partitionBy("state_code", "imm_model")
        .orderBy(unix_date("imm_arrival_date"))
        .rangeBetween(-6, 0)
    )
    return labels.with_travel_mode(decoded, "inner").select(
        "imm_arrival_date",
        "state_code",
        "imm_model",
        "state_name",
        "travel_mode",
        "travellers",
        F.sum("travellers").over(rolling_window).alias("travellers_7_days"),
    )


def spread_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Report daily and rolling 7-day entries by state and travel mode for all arrivals."""
    star = open_star(spark, root)
    return count_daily_entries(
        star.arrivals("imm_port", "imm_arrival_date", "imm_model"), star.labels
    )


def with_route(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Return arrivals with a known port state (`from_state`) and destination state (`to_state`)."""
    routes = labels.with_port(arrivals, "inner").withColumnsRenamed(
        {"port_state_code": "from_state", "imm_address": "to_state"}
    )
    return labels.in_listed_state(
        labels.in_listed_state(routes, "from_state"), "to_state"
    )


def filter_interstate_arrivals(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Filter to arrivals with a known route whose destination state differs from the port state."""
    return with_route(arrivals, labels).filter(col("from_state") != col("to_state"))


def compute_interstate_flows(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Count travellers per route and compute each route's share of its `from_state` total."""
    traveller_count = col("travellers")
    return (
        with_route(arrivals, labels)
        .groupBy("from_state", "to_state")
        .agg(count("*").alias("travellers"))
        .withColumn(
            "share",
            traveller_count
            / F.sum(traveller_count).over(Window.partitionBy("from_state")),
        )
    )


def state_flows(spark: SparkSession, root: str) -> DataFrame:
    """Report traveller counts from each port state to each destination state."""
    star = open_star(spark, root)
    return compute_interstate_flows(
        star.arrivals("imm_port", "imm_address"), star.labels
    )


def compute_state_pagerank(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Compute each state's PageRank in the interstate travel graph, weighted by traveller count."""
    edges = (
        filter_interstate_arrivals(arrivals, labels)
        .groupBy("from_state", "to_state")
        .count()
    )
    ranks = page_rank(
        labels.state_codes("node"), edges.toDF("source", "target", "weight")
    )
    return ranks.withColumnRenamed("node", "state_code")


def state_spread_rank(spark: SparkSession, root: str) -> DataFrame:
    """Report each state's centrality as a destination for interstate travel."""
    star = open_star(spark, root)
    return compute_state_pagerank(star.arrivals("imm_port", "imm_address"), star.labels)


def compute_earliest_reach(
    arrivals: DataFrame, labels: Labels, start_date: date
) -> DataFrame:
    """Find the earliest date each state can reach each other state via trips in the start year."""
    edges = (
        filter_interstate_arrivals(
            arrivals.filter(year("imm_arrival_date") == start_date.year), labels
        )
        .select("from_state", "to_state", "imm_arrival_date")
        .toDF("source", "target", "day")
    )
    earliest_arrivals = compute_earliest_arrival(
        labels.state_codes("node"), edges, start_date
    )
    return earliest_arrivals.withColumnsRenamed(
        {"start": "start_state", "node": "reached_state"}
    )


def spread_earliest_reach(
    spark: SparkSession, root: str, start_date: date = date(2016, 4, 1)
) -> DataFrame:
    """Report how soon an outbreak in one state on `start_date` could reach each other state."""
    star = open_star(spark, root)
    arrivals = star.arrivals("imm_port", "imm_arrival_date", "imm_address")
    return compute_earliest_reach(arrivals, star.labels, start_date)
