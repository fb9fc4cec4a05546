"""Schemas of the raw inputs."""

ARRIVAL_FIELDS = {
    "cicid": "double",
    "i94yr": "double",
    "i94mon": "double",
    "i94cit": "double",
    "i94visa": "double",
    "i94port": "string",
    "arrdate": "double",
    "depdate": "double",
    "i94mode": "double",
    "i94addr": "string",
    "airline": "string",
    "fltno": "string",
    "biryear": "double",
    "gender": "string",
    "visatype": "string",
}

ARTICLE_FIELDS = dict.fromkeys(
    [
        "cord_uid",
        "source_x",
        "title",
        "license",
        "abstract",
        "publish_time",
        "authors",
        "url",
    ],
    "string",
)

# Maps each demographic column to its header in the source files.
DEMOGRAPHIC_HEADERS = {
    "city": "City",
    "state_name": "State",
    "median_age": "Median Age",
    "male_population": "Male Population",
    "female_population": "Female Population",
    "total_population": "Total Population",
    "number_of_veterans": "Number of Veterans",
    "foreign_born": "Foreign-born",
    "average_household_size": "Average Household Size",
    "state_code": "State Code",
    "race": "Race",
    "race_count": "Count",
}
DEMOGRAPHIC_FIELDS = dict.fromkeys(DEMOGRAPHIC_HEADERS, "string")

_RECEIVED_AT_FIELD = {"received_at": "timestamp_ntz"}
_FILE_FIELDS = {"file_id": "bigint", "file_name": "string", **_RECEIVED_AT_FIELD}
_CASE_REPORT_FIELDS = {
    "week_start": "date",
    "new_cases": "bigint",
    **_RECEIVED_AT_FIELD,
}

SOURCE_COLUMNS = {
    "arrivals": ARRIVAL_FIELDS | _RECEIVED_AT_FIELD,
    "articles": ARTICLE_FIELDS | _RECEIVED_AT_FIELD,
    "city_demographics": DEMOGRAPHIC_FIELDS,
    "demographic_revisions": {
        "revision_id": "bigint",
        "city": "string",
        "state_code": "string",
        "median_age": "string",
        "total_population": "string",
        "effective_on": "date",
        **_RECEIVED_AT_FIELD,
    },
    "code_books": {
        "edition_id": "bigint",
        "file_name": "string",
        "issued_on": "date",
        "content": "string",
    },
    "state_cases": {
        "report_id": "bigint",
        "state_code": "string",
        **_CASE_REPORT_FIELDS,
    },
    "origin_cases": {
        "report_id": "bigint",
        "origin_code": "bigint",
        "population": "bigint",
        **_CASE_REPORT_FIELDS,
    },
    "local_articles": ARTICLE_FIELDS | _RECEIVED_AT_FIELD,
    "article_opens": {
        "open_id": "bigint",
        "cicid": "bigint",
        "cord_uid": "string",
        "action": "string",
        **_RECEIVED_AT_FIELD,
    },
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "arrival_files": _FILE_FIELDS | {"content": "binary"},
    "article_files": _FILE_FIELDS | {"content": "string"},
    "demographics_files": _FILE_FIELDS | {"content": "string"},
}
