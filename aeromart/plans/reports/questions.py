"""Reports for the five standard business questions.

Each report takes *cells*: pre-aggregated rows that together count every fact exactly once. Cells
can come from one level of a materialized cube or directly from the star schema, so both sources
share the same code and produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    grouping,
    row_number,
    struct,
    when,
)

from aeromart import vocabulary as V
from aeromart.errors import ConfigurationError
from aeromart.functions.numbers import rounded_rate
from aeromart.functions.text import map_values, fill_null
from aeromart.operators.ranking import top_n_per_group
from aeromart.operators.rollups import roll_up
from aeromart.operators.sizing import broadcast_if_bounded
from aeromart.plans.cubes import definitions as cubes
from aeromart.plans.cubes.definitions import (
    DISRUPTION_RATE,
    STATUS_RATES,
    Cube,
    rate_columns,
)
from aeromart.plans.star import MEASURES, Star, disruption_count, summed_measures

# Maps each geography level to its name column and its placeholder for unknown values.
PLACE_LEVELS = {
    "Continent": ("continent_name", V.UNKNOWN),
    "Country": ("country_name", V.UNKNOWN_COUNTRY),
    "Region": ("region_name", V.UNKNOWN_REGION),
    "Airport": ("airport_name", V.UNKNOWN_AIRPORT),
}
_SEGMENT = ("quarter", "continent_name", "age_group")
_AIRPORT = ("airport_ident", "airport_name")


@dataclass(frozen=True)
class ReportSettings:
    """The number of entries per ranking and the minimum record count for ranking by rate."""

    top_k: int = 10
    min_records: int = 100

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ConfigurationError("top_k must be at least 1.")


def totals_by_place(
    cells: DataFrame, levels: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Aggregate cells by ``geography_level``, ``geography_name`` and any extra grouping keys.

    Places that share a name at the same level are aggregated together.
    """
    name_columns = [col(PLACE_LEVELS[level][0]).alias(level) for level in levels]
    unpivoted = cells.unpivot(
        [*extra_keys, *MEASURES], name_columns, "geography_level", "geography_name"
    )
    return unpivoted.groupBy("geography_level", "geography_name", *extra_keys).agg(
        *summed_measures()
    )


def is_known_place() -> Column:
    """Return a predicate that excludes the unknown placeholders from ``totals_by_place`` output."""
    unknown_names = {level: unknown for level, (_, unknown) in PLACE_LEVELS.items()}
    return col("geography_name") != map_values("geography_level", unknown_names)


def status_order() -> Column:
    """Return a sort key that puts standard statuses in report order and all others last."""
    positions = {
        status: position for position, status in enumerate(V.STANDARD_STATUSES, start=1)
    }
    return fill_null(map_values("flight_status", positions), len(positions) + 1)


def disruption_rate_leaders(cells: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the countries and regions with the highest share of delayed or cancelled flights."""
    places = (
        totals_by_place(cells, ["Country", "Region"])
        .where(is_known_place() & (col("total_records") >= settings.min_records))
        .select(
            "geography_level",
            "geography_name",
            "total_records",
            "delayed_count",
            "cancelled_count",
            disruption_count().alias("combined_disruption_count"),
            *rate_columns(["delayed_rate", "cancelled_rate", DISRUPTION_RATE]),
        )
    )
    order_by = [desc(DISRUPTION_RATE), "geography_name"]
    top_places = top_n_per_group(places, ["geography_level"], order_by, settings.top_k)
    return top_places.select("geography_level", "rank", *places.columns[1:])


def status_mix_by_period(cells: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the status distribution by month and quarter."""
    levels = {level: cubes.TIME_CUBE.levels[level] for level in ("Quarter", "Month")}
    month_name = when(grouping("month") == 0, F.min("month_name")).alias("month_name")
    period_counts = roll_up(
        cells, levels, "time_level", [month_name, _status_count()], ["flight_status"]
    )
    period_columns = ["time_level", *levels["Month"]]
    return period_counts.select(
        *period_columns,
        "month_name",
        "flight_status",
        "status_count",
        _status_rate_within(period_columns),
    )


def busiest_airports_status_mix(
    cells: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return the status distribution of the airports with the most traffic."""
    status_counts = (
        cells.where(col("airport_name") != V.UNKNOWN_AIRPORT)
        .where(col("airport_ident").isNotNull())
        .groupBy(*_AIRPORT, "flight_status")
        .agg(_status_count())
    )
    order_by = [desc("total_records"), *_AIRPORT]
    top_airports = (
        status_counts.groupBy(*_AIRPORT)
        .agg(F.sum("status_count").alias("total_records"))
        .orderBy(*order_by)
        .limit(settings.top_k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )
    return status_counts.join(
        broadcast_if_bounded(top_airports, settings.top_k), list(_AIRPORT)
    ).select(
        "rank",
        *_AIRPORT,
        "total_records",
        "flight_status",
        status_order().alias("status_order"),
        "status_count",
        rounded_rate("status_count", "total_records").alias("status_rate"),
    )


def navaid_performance_by_level(
    cells: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Return status rates by navaid count bucket for all continents and the busiest places."""
    place_window = Window.partitionBy("geography_level", "geography_name")
    places = (
        totals_by_place(cells, list(PLACE_LEVELS), "navaid_count_bucket")
        .where(is_known_place())
        .withColumn("traffic", F.sum("total_records").over(place_window))
    )
    # Give each continent its own window partition so it ranks first and passes the top-k filter.
    continent = when(col("geography_level") == "Continent", col("geography_name"))
    rank_window = Window.partitionBy("geography_level", continent)
    rank = dense_rank().over(rank_window.orderBy(desc("traffic"), "geography_name"))
    return (
        places.withColumn("rank", rank)
        .where(col("rank") <= settings.top_k)
        .select(
            col("geography_level").alias("hierarchy_level"),
            col("geography_name").alias("hierarchy_name"),
            "navaid_count_bucket",
            "total_records",
            *rate_columns([*STATUS_RATES, DISRUPTION_RATE]),
        )
    )


def segment_status_mix(cells: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return the status distribution by quarter, continent and age group."""
    segments = cells.groupBy(*_SEGMENT, "flight_status").agg(_status_count())
    return segments.select("*", _status_rate_within(_SEGMENT))


def _status_count() -> Column:
    return F.sum("total_records").alias("status_count")


def _status_rate_within(partition_columns: Sequence[str]) -> Column:
    group_total = F.sum("status_count").over(Window.partitionBy(*partition_columns))
    return rounded_rate("status_count", group_total).alias("status_rate")


@dataclass(frozen=True, eq=False)
class BusinessQuestion:
    """A report definition and the source of its input cells.

    Attributes:
        name: The export name.
        answer: The function that computes the report from cells.
        grain: The dimension columns required in the input cells.
        cube: The cube that can supply the input cells.
        level: The coarsest cube level that contains all ``grain`` columns.
        order_by: The report's sort columns. ``flight_status`` sorts by ``status_order``.
    """

    name: str
    answer: Callable[[DataFrame, ReportSettings], DataFrame]
    grain: tuple[str, ...]
    cube: Cube
    level: str | int
    order_by: tuple[str, ...]

    def from_star(
        self, star: Star, settings: ReportSettings = ReportSettings()
    ) -> DataFrame:
        return self.answer(star.totals(self.grain), settings)

    def from_cube(
        self, cube_df: DataFrame, settings: ReportSettings = ReportSettings()
    ) -> DataFrame:
        return self.answer(self.cube.level(cube_df, self.level), settings)

    def sort_columns(self) -> list[Column | str]:
        return [
            struct(status_order(), c) if c == "flight_status" else c
            for c in self.order_by
        ]


DISRUPTION_RATES = BusinessQuestion(
    "bq1",
    disruption_rate_leaders,
    grain=("country_name", "region_name"),
    cube=cubes.GEOGRAPHY_CUBE,
    level="Region",
    order_by=("geography_level", "rank"),
)
PERIODS = BusinessQuestion(
    "bq2",
    status_mix_by_period,
    grain=("year", "quarter", "month", "month_name", "flight_status"),
    cube=cubes.TIME_CUBE,
    level="Month",
    order_by=("time_level", "year", "quarter", "month", "flight_status"),
)
BUSIEST_AIRPORTS = BusinessQuestion(
    "bq3",
    busiest_airports_status_mix,
    grain=(*_AIRPORT, "flight_status"),
    cube=cubes.GEOGRAPHY_CUBE,
    level="Airport",
    order_by=("rank", "flight_status"),
)
NAVAID_PERFORMANCE = BusinessQuestion(
    "bq4",
    navaid_performance_by_level,
    grain=(
        "continent_name",
        "country_name",
        "region_name",
        "airport_name",
        "navaid_count_bucket",
    ),
    cube=cubes.NAVAID_CUBE,
    level="Airport",
    order_by=("hierarchy_level", "hierarchy_name", "navaid_count_bucket"),
)
SEGMENTS = BusinessQuestion(
    "bq5",
    segment_status_mix,
    grain=(*_SEGMENT, "flight_status"),
    cube=cubes.PASSENGER_CUBE,
    level=0b0001,  # Only gender is rolled up.
    order_by=(*_SEGMENT, "flight_status"),
)
QUESTIONS = (DISRUPTION_RATES, PERIODS, BUSIEST_AIRPORTS, NAVAID_PERFORMANCE, SEGMENTS)
