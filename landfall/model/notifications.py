"""Build the notification fact table by joining travellers to articles on arrival date and to
demographics on the port's state.

The joins fan out: an arrival with two articles and three demographics rows yields six rows, so the
fact table is far larger than its inputs. All filters and shuffles therefore run before the fan-out.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from landfall.functions.dates import is_date_between
from landfall.model.star import Star
from landfall.model.tables import ARRIVAL_ID, NOTIFICATIONS
from landfall.operators.joins import join_lookup, tiled_join_on_date
from landfall.storage.scratch import Scratch, materialize_all


@dataclass(frozen=True)
class NotificationRules:
    """Filter criteria for the arrivals, articles and demographics to join. Ranges are inclusive.

    `month` and `year` select the arrivals' reporting period; None disables that filter.
    """

    first_day: date = date(2016, 4, 1)
    last_day: date = date(2016, 4, 2)
    month: int | None = 4
    year: int | None = None
    min_group_count: int = 30_000
    min_median_age: int = 30
    max_median_age: int = 31
    complete_articles_only: bool = False

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(f"the window {self.first_day} to {self.last_day} is empty")

    def partitions(self) -> list[str]:
        """Return the fact table partitions covered by the date window."""
        day_offsets = range((self.last_day - self.first_day).days + 1)
        return [
            NOTIFICATIONS.partition(self.first_day + timedelta(offset))
            for offset in day_offsets
        ]

    def in_window(self, date_col: str) -> Column:
        """Return a predicate for rows whose `date_col` falls within the date window."""
        return is_date_between(col(date_col), self.first_day, self.last_day)

    def in_period(self) -> Column:
        """Return a predicate for arrivals reported in the configured month and year."""
        condition = lit(True)
        if self.month is not None:
            condition &= col("imm_month") == self.month
        if self.year is not None:
            condition &= col("imm_year") == self.year
        return condition

    def takes_arrival(self) -> Column:
        """Return a predicate for arrivals eligible for notification, without checking the port."""
        return (
            isnotnull(ARRIVAL_ID)
            & self.in_period()
            & self.in_window("imm_arrival_date")
        )

    def takes_article(self) -> Column:
        """Return a predicate for articles to include in notifications."""
        condition = self.in_window("news_publish_time")
        if self.complete_articles_only:
            condition &= isnotnull("news_title") & isnotnull("news_abstract")
        return condition

    def takes_city_row(self) -> Column:
        """Return the demographics predicate on group count and median age (rounded half up)."""
        age = F.round("cidemo_median_age")
        return (col("cidemo_count") >= self.min_group_count) & age.between(
            self.min_median_age, self.max_median_age
        )


DEFAULT_RULES = NotificationRules()
DIGEST_RULES = NotificationRules(
    last_day=date(2016, 5, 1),
    month=None,
    year=2016,
    max_median_age=60,
    complete_articles_only=True,
)


def join_ports_to_demographics(star: Star, rules: NotificationRules) -> DataFrame:
    """Return all ports with `city_rows`, the count of eligible demographics rows in their state."""
    state_counts_df = (
        star.demographics()
        .filter(rules.takes_city_row())
        .groupBy(col("cidemo_state_code").alias("port_state_code"))
        .agg(count("*").alias("city_rows"))
    )
    return (
        star.labels.ports()
        .join(state_counts_df, "port_state_code", "left")
        .fillna({"city_rows": 0})
    )


def filter_arrivals_with_demographics(
    arrivals_df: DataFrame, star: Star, rules: NotificationRules
) -> DataFrame:
    """Keep arrivals whose port has `city_rows` > 0, adding `join_ports_to_demographics` columns."""
    ports_df = join_ports_to_demographics(star, rules).filter(col("city_rows") > 0)
    return star.labels.join(arrivals_df, ports_df, ["imm_port"], "inner")


def select_recipients(
    arrivals_df: DataFrame, star: Star, rules: NotificationRules
) -> DataFrame:
    """Select arrivals that satisfy all rules and add the `news_publish_time` join key."""
    eligible_df = filter_arrivals_with_demographics(
        arrivals_df.filter(rules.takes_arrival()), star, rules
    )
    return eligible_df.withColumn("news_publish_time", col("imm_arrival_date"))


def build_notification_fact(
    star: Star, rules: NotificationRules = DEFAULT_RULES, scratch: Scratch | None = None
) -> DataFrame:
    """Build the 34-column fact table, partitioned and sorted for writing by publication date.

    The filtered inputs are materialized in `scratch` if given, or else until the application exits.
    """
    star = star.focused_on(rules.first_day, rules.last_day)
    input_dfs = [
        select_recipients(star.travellers(), star, rules),
        star.news().filter(rules.takes_article()),
        star.demographics().filter(rules.takes_city_row()),
    ]
    travellers_df, articles_df, demographics_df = (
        scratch.keep_all(input_dfs) if scratch else materialize_all(input_dfs)
    )
    joined_df = tiled_join_on_date(
        travellers_df, articles_df, "news_publish_time", col("city_rows")
    )
    demographics_lookup_df = demographics_df.withColumn(
        "port_state_code", col("cidemo_state_code")
    )
    port_columns = {
        "code_of_imm_destination_city": col("imm_port"),
        "value_of_imm_destination_city": col("port_city"),
        "value_of_alias_imm_destination_city": col("port_state_code"),
    }
    fact_df = join_lookup(
        joined_df, demographics_lookup_df, ["port_state_code"]
    ).withColumns(port_columns)
    return fact_df.select(*NOTIFICATIONS.columns)
