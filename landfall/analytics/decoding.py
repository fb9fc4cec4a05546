"""Decode arrival codes to names. Unknown codes map to null and no rows are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.model.editions import build_edition_timeline
from landfall.model.labels import Labels, build_lookup_per_edition
from landfall.model.star import RawStar, open_star
from landfall.model.tables import ARRIVAL_ID, ORIGIN_NAMES, PORTS
from landfall.operators.joins import join_lookup
from landfall.sources.code_books import parse_entries
from landfall.storage.scratch import materialize


def decode_arrivals(arrivals: DataFrame, labels: Labels) -> DataFrame:
    """Look up the port, state, travel mode, visa category and origin names for each arrival."""
    decoded = labels.with_state_name(
        labels.with_port(arrivals), "port_state_code", "port_state"
    )
    decoded = labels.with_state_name(decoded, "imm_address", "address_state")
    decoded = labels.with_visa_category(labels.with_travel_mode(decoded))
    return join_lookup(
        decoded, labels.table(ORIGIN_NAMES), ["imm_cntyl"], "left"
    ).select(
        ARRIVAL_ID,
        "imm_arrival_date",
        "port_city",
        "port_state",
        "address_state",
        "travel_mode",
        "visa_category",
        "origin_name",
    )


def arrivals_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Decode all arrivals using the lake's lookup tables or the current code book."""
    star = open_star(spark, root)
    code_cols = ["imm_cntyl", "imm_visa", "imm_port", "imm_model", "imm_address"]
    return decode_arrivals(
        star.arrivals(ARRIVAL_ID, "imm_arrival_date", *code_cols), star.labels
    )


def join_ports_as_of_arrival(arrivals: DataFrame, code_books: DataFrame) -> DataFrame:
    """Add the code book edition effective on each arrival date and that edition's port details."""
    ports = build_lookup_per_edition(parse_entries(code_books), PORTS).toDF(
        "edition_id", "imm_port", "port_city", "port_state_code"
    )
    arrivals_with_edition = build_edition_timeline(code_books).as_of(
        arrivals, col("imm_arrival_date"), edition_id=col("in_force.edition_id")
    )
    return join_lookup(
        arrivals_with_edition, materialize(ports), ["edition_id", "imm_port"], "left"
    ).select(*arrivals.columns, "edition_id", "port_city", "port_state_code")


def arrival_ports_as_of(spark: SparkSession, source_root: str) -> DataFrame:
    """Look up each port as of the arrival date, so later editions do not change past results."""
    star = RawStar.at(spark, source_root)
    arrivals = star.arrivals(ARRIVAL_ID, "imm_arrival_date", "imm_port")
    return join_ports_as_of_arrival(arrivals, star.source("code_books"))
