"""Attributes derived from dimension columns, shared by reports, models and streams."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, floor, isnull, when, year

from landfall.functions.text import OUTBREAK_PATTERN, matches

AIR, SEA, LAND = 1, 2, 3
MAX_AGE = 110

# Article class labels for model training.
LABEL_WITHOUT_ABSTRACT = "Covid_News_Abstract_Null"
LABEL_WITH_ABSTRACT = "Covid_News_Abstract"
LABEL_OTHER_NEWS = "Other News"


def stay_days() -> Column:
    """Return the length of stay in days, which is negative if departure precedes arrival."""
    return datediff("imm_departure_date", "imm_arrival_date")


def age_on_arrival() -> Column:
    """Return the arrival year minus the birth year, without range validation."""
    return year("imm_arrival_date").cast("bigint") - col("imm_person_birth_year")


def plausible_age() -> Column:
    """Return the age on arrival if it is between 0 and `MAX_AGE`, otherwise null."""
    age = age_on_arrival()
    return when(age.between(0, MAX_AGE), age).cast("int")


def age_band() -> Column:
    """Bucket the plausible age by decade: 0, 10, 20 and so on."""
    return (floor(plausible_age() / 10) * 10).cast("int")


def is_outbreak_news(pattern: str = OUTBREAK_PATTERN) -> Column:
    """Return whether the article title matches `pattern`."""
    return matches(col("news_title"), pattern)


def training_label(pattern: str = OUTBREAK_PATTERN) -> Column:
    """Return the standard training label, which flags a matching title or a null abstract."""
    is_flagged = is_outbreak_news(pattern) | isnull("news_abstract")
    return when(is_flagged, LABEL_WITHOUT_ABSTRACT).otherwise(LABEL_WITH_ABSTRACT)


def keyword_label(pattern: str = OUTBREAK_PATTERN) -> Column:
    """Return a stricter label that classifies only matching titles as outbreak news."""
    return (
        when(~is_outbreak_news(pattern), LABEL_OTHER_NEWS)
        .when(isnull("news_abstract"), LABEL_WITHOUT_ABSTRACT)
        .otherwise(LABEL_WITH_ABSTRACT)
    )
