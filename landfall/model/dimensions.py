"""Build the arrival, personal, news and demographics dimensions from raw records.

The `cast_*` functions convert every record version and also support streaming DataFrames. The
`build_*_dimension` functions then deduplicate by key. Whitespace, letter case and implausible
values are preserved; validation is handled by `landfall.quality`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, conv, length, lit, md5

from landfall.functions.dates import leading_date, sas_date
from landfall.functions.numbers import parse_float, parse_int, to_bigint, to_int
from landfall.model.tables import ARRIVAL_ID, ARTICLE_ID, PERSONAL
from landfall.operators.dedupe import min_row_per_key


def record_id() -> Column:
    """Return the ID of a raw arrival record as a bigint."""
    return to_bigint("cicid")


def person_key(arrival_id: Column) -> Column:
    """Format a record ID as a personal dimension key (6 -> '6.0'), avoiding scientific notation."""
    return concat(arrival_id.cast("string"), lit(".0"))


def cast_arrivals(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Cast raw records to the arrival schema and append `extra_cols`."""
    return raw_df.select(
        record_id().alias(ARRIVAL_ID),
        to_int("i94yr").alias("imm_year"),
        to_int("i94mon").alias("imm_month"),
        to_int("i94cit").alias("imm_cntyl"),
        to_int("i94visa").alias("imm_visa"),
        F.col("i94port").alias("imm_port"),
        sas_date("arrdate").alias("imm_arrival_date"),
        sas_date("depdate").alias("imm_departure_date"),
        to_int("i94mode").alias("imm_model"),
        F.col("i94addr").alias("imm_address"),
        F.col("airline").alias("imm_airline"),
        F.col("fltno").alias("imm_flight_no"),
        *extra_cols,
    )


def cast_personal(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the numeric record ID and typed traveller attributes, and append `extra_cols`."""
    return raw_df.select(
        record_id().alias(ARRIVAL_ID),
        to_int("biryear").alias("imm_person_birth_year"),
        F.col("gender").alias("imm_person_gender"),
        F.col("visatype").alias("imm_visatype"),
        *extra_cols,
    )


def cast_news(raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Cast raw records to the news schema and append `extra_cols`."""
    return raw_df.select(
        F.col("cord_uid").alias(ARTICLE_ID),
        F.col("source_x").alias("news_source"),
        F.col("title").alias("news_title"),
        F.col("license").alias("news_licence"),
        F.col("abstract").alias("news_abstract"),
        leading_date("publish_time").alias("news_publish_time"),
        F.col("authors").alias("news_authors"),
        F.col("url").alias("news_url"),
        *extra_cols,
    )


def cast_demographics(raw_df: DataFrame) -> DataFrame:
    """Select and cast the demographics columns. `cidemo_count` is the row's race group count."""
    return raw_df.select(
        F.col("city").alias("cidemo_city"),
        F.col("state_name").alias("cidemo_state"),
        parse_float("median_age").alias("cidemo_median_age"),
        parse_int("total_population").alias("cidemo_total_population"),
        F.col("state_code").alias("cidemo_state_code"),
        parse_int("race_count").alias("cidemo_count"),
    )


def build_arrival_dimension(
    raw_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate arrivals by record ID, keeping the minimum row. `columns` defaults to all."""
    return min_row_per_key(cast_arrivals(raw_df), [ARRIVAL_ID], columns)


def build_personal_with_record_id(raw_df: DataFrame) -> DataFrame:
    """Build the personal dimension plus the numeric ID, which is cheaper to shuffle and join on."""
    personal_df = min_row_per_key(cast_personal(raw_df), [ARRIVAL_ID])
    return personal_df.withColumn("imm_per_cic_id", person_key(F.col(ARRIVAL_ID)))


def build_personal_dimension(raw_df: DataFrame) -> DataFrame:
    """Deduplicate travellers by record ID, independently of the arrival dimension."""
    return build_personal_with_record_id(raw_df).select(*PERSONAL.columns)


def build_news_dimension(raw_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate articles by ID, keeping the minimum row. Undated articles are included."""
    return min_row_per_key(cast_news(raw_df), [ARTICLE_ID], columns)


def build_demographics_dimension(raw_df: DataFrame) -> DataFrame:
    """Deduplicate demographics rows and add a hash-based surrogate key.

    The key is deterministic, so facts and dimensions written at different times stay consistent.
    Each value is length-prefixed so that different rows never produce the same hash input.
    """
    demographics_df = cast_demographics(raw_df).distinct()
    string_cols = [F.col(name).cast("string") for name in demographics_df.columns]
    hash_input = concat_ws(
        "|", *[concat_ws(":", length(col), col) for col in string_cols]
    )
    return demographics_df.withColumn(
        "cidemo_id", conv(md5(hash_input).substr(1, 15), 16, 10).cast("bigint")
    )
