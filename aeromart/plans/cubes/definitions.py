"""Definitions of the four status cubes.

Flight status is never rolled up, so rates within a cell are normally 0 or 1; reports sum across
statuses before computing rates. Cells are grouped by label, not by key, and include unknown members.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, when

from aeromart.functions.numbers import rounded_rate
from aeromart.operators.rollups import (
    Levels,
    cube_levels,
    rollup_levels,
    level_columns,
    roll_up,
)
from aeromart.plans.star import MEASURES, Star, disruption_count, summed_measures

STATUS_RATES = ("delayed_rate", "cancelled_rate", "ontime_rate")
DISRUPTION_RATE = "combined_disruption_rate"
SEGMENT_COLUMNS = ("quarter", "continent_name", "age_group", "gender")


def rate_columns(rate_names: Sequence[str]) -> list[Column]:
    """Return a column for each named rate: its count divided by ``total_records``."""

    def get_numerator(name: str) -> Column | str:
        return (
            disruption_count()
            if name == DISRUPTION_RATE
            else name.replace("_rate", "_count")
        )

    return [
        rounded_rate(get_numerator(name), "total_records").alias(name)
        for name in rate_names
    ]


@dataclass(frozen=True, eq=False)
class Cube:
    """Measures and rates at several levels of aggregation.

    Attributes:
        name: The output table name.
        level_column: The column that holds each cell's aggregation level label.
        levels: The grouping columns for each level.
        within: The grouping columns shared by all levels.
        caption: A display column, aggregated with ``min`` and populated only at the finest level.
        rates: The rates to derive from the measures.
    """

    name: str
    level_column: str
    levels: Levels
    within: tuple[str, ...] = ("flight_status",)
    caption: str | None = None
    rates: tuple[str, ...] = STATUS_RATES

    @property
    def grain(self) -> list[str]:
        """The star schema columns required to build the cube."""
        return [
            *level_columns(self.levels),
            *filter(None, [self.caption]),
            *self.within,
        ]

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a cell: the level first, then in hierarchy order."""
        return [self.level_column, *level_columns(self.levels), *self.within]

    def build(self, star: Star) -> DataFrame:
        return self.from_totals(star.totals(self.grain))

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        """Roll up pre-aggregated totals, which avoids expanding the fact rows once per level."""
        aggregates = summed_measures()
        if self.caption:
            caption_expr = when(grouping_id() == 0, F.min(self.caption))
            aggregates.append(caption_expr.alias(self.caption))
        cells_df = roll_up(
            totals_df, self.levels, self.level_column, aggregates, self.within
        )
        return self._with_rates(cells_df)

    def merge(self, cube_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Merge two cubes by summing the measures of matching cells and recomputing the rates."""
        aggregates = summed_measures()
        if self.caption:
            aggregates.append(F.min(self.caption).alias(self.caption))
        return self._with_rates(
            cube_df.unionByName(other_df).groupBy(*self.key).agg(*aggregates)
        )

    def level(self, cube_df: DataFrame, label: str | int) -> DataFrame:
        """Filter the cube to one aggregation level, which counts every fact exactly once."""
        if label not in self.levels:
            raise ValueError(f"{self.name} has no level {label!r}.")
        return cube_df.where(col(self.level_column) == label)

    def _with_rates(self, cells_df: DataFrame) -> DataFrame:
        return cells_df.select(
            self.level_column, *self.grain, *MEASURES, *rate_columns(self.rates)
        )


def _geography_levels(*airport_columns: str) -> Levels:
    return rollup_levels(
        "All Geography",
        {
            "Continent": ["continent_name"],
            "Country": ["country_name"],
            "Region": ["region_name"],
            "Airport": airport_columns,
        },
    )


TIME_CUBE = Cube(
    "cube_time_status",
    "time_level",
    rollup_levels(
        "All Time", {"Year": ["year"], "Quarter": ["quarter"], "Month": ["month"]}
    ),
    caption="month_name",
)
# Airport names are not unique, so this cube's finest level also groups by ident.
GEOGRAPHY_CUBE = Cube(
    "cube_geo_status",
    "geography_level",
    _geography_levels("airport_name", "airport_ident"),
    caption="departure_airport_code",
)
NAVAID_CUBE = Cube(
    "cube_navaid_geo_status",
    "geography_level",
    _geography_levels("airport_name"),
    within=("navaid_count_bucket", "navaid_type_group", "flight_status"),
    rates=(*STATUS_RATES, DISRUPTION_RATE),
)
PASSENGER_CUBE = Cube(
    "cube_passenger_status", "grouping_id", cube_levels(SEGMENT_COLUMNS)
)
CUBES = (TIME_CUBE, GEOGRAPHY_CUBE, NAVAID_CUBE, PASSENGER_CUBE)


def build_all_cubes(star: Star) -> dict[Cube, DataFrame]:
    """Build all four cubes with one fact table scan and one join per dimension."""
    totals_dfs = star.shared_totals([cube.grain for cube in CUBES])
    return {
        cube: cube.from_totals(totals_df) for cube, totals_df in zip(CUBES, totals_dfs)
    }
