"""Star schema table definitions: nine dimensions and the notification fact table."""

from dataclasses import replace

from landfall.storage.table import Table

DIMENSION_LAYER = "dimension_table"
FACT_LAYER = "fact_table"
LOOKUP_LAYER = "lookup_table"

ARRIVAL_ID = "imm_main_cic_id"
ARTICLE_ID = "news_cord_uid"

PERSONAL = Table(
    DIMENSION_LAYER,
    "df_immigration_personal",
    {
        "imm_per_cic_id": "string",
        "imm_person_birth_year": "int",
        "imm_person_gender": "string",
        "imm_visatype": "string",
    },
    key=["imm_per_cic_id"],
    partition_by=["imm_person_birth_year"],
)

ARRIVALS = Table(
    DIMENSION_LAYER,
    "immigration_main_information",
    {
        "imm_main_cic_id": "bigint",
        "imm_year": "int",
        "imm_month": "int",
        "imm_cntyl": "int",
        "imm_visa": "int",
        "imm_port": "string",
        "imm_arrival_date": "date",
        "imm_departure_date": "date",
        "imm_model": "int",
        "imm_address": "string",
        "imm_airline": "string",
        "imm_flight_no": "string",
    },
    key=[ARRIVAL_ID],
    partition_by=["imm_year", "imm_month"],
)

NEWS = Table(
    DIMENSION_LAYER,
    "news_article_data",
    {
        "news_cord_uid": "string",
        "news_source": "string",
        "news_title": "string",
        "news_licence": "string",
        "news_abstract": "string",
        "news_publish_time": "date",
        "news_authors": "string",
        "news_url": "string",
    },
    key=[ARTICLE_ID],
    partition_by=["news_publish_time"],
)

DEMOGRAPHICS = Table(
    DIMENSION_LAYER,
    "us_cities_demographics_data",
    {
        "cidemo_city": "string",
        "cidemo_state": "string",
        "cidemo_median_age": "float",
        "cidemo_total_population": "int",
        "cidemo_state_code": "string",
        "cidemo_count": "int",
        "cidemo_id": "bigint",
    },
    key=["cidemo_id"],
)

ORIGINS = Table(
    DIMENSION_LAYER,
    "imm_city_res_label",
    {"col_of_imm_cntyl": "int", "value_of_imm_cntyl": "string"},
    key=["col_of_imm_cntyl"],
)

PORTS = Table(
    DIMENSION_LAYER,
    "imm_destination_city",
    {
        "code_of_imm_destination_city": "string",
        "value_of_imm_destination_city": "string",
        "value_of_alias_imm_destination_city": "string",
    },
    key=["code_of_imm_destination_city"],
)

MODES = Table(
    DIMENSION_LAYER,
    "imm_travel_code",
    {"code_of_imm_travel_code": "float", "value_of_imm_travel_code": "string"},
    key=["code_of_imm_travel_code"],
)

STATES = Table(
    DIMENSION_LAYER,
    "imm_address",
    {"code_of_imm_address": "string", "value_of_imm_address": "string"},
    key=["code_of_imm_address"],
)

VISAS = Table(
    DIMENSION_LAYER,
    "imm_visa",
    {"code_of_imm_visa": "int", "value_of_imm_visa": "string"},
    key=["code_of_imm_visa"],
)

NOTIFICATIONS = Table(
    FACT_LAYER,
    "notification",
    ARRIVALS.columns
    | PERSONAL.columns
    | NEWS.columns
    | DEMOGRAPHICS.columns
    | PORTS.columns,
    key=[ARRIVAL_ID, ARTICLE_ID, "cidemo_id"],
    partition_by=["news_publish_time"],
)

# Unlike the PORTS and ORIGINS dimensions, these lookups include labels without a comma.
ALL_PORTS = replace(PORTS, layer=LOOKUP_LAYER, name="all_ports")
ORIGIN_NAMES = Table(
    LOOKUP_LAYER,
    "origin_names",
    {"imm_cntyl": "int", "origin_name": "string"},
    key=["imm_cntyl"],
)

LOOKUPS = (ORIGINS, PORTS, MODES, STATES, VISAS)
COMPLETE_LOOKUPS = (ALL_PORTS, ORIGIN_NAMES)
DIMENSIONS = (PERSONAL, ARRIVALS, NEWS, DEMOGRAPHICS, *LOOKUPS)
STAR_TABLES = (*DIMENSIONS, NOTIFICATIONS)
