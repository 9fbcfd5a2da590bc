"""Column expressions shared by the operators."""

from loadlens.functions.rounding import (
    half_even_div, watts_to_units,
    UNITS_PER_WATT, UNITS_PER_CENT,
)
from loadlens.functions.keys import (
    day_key, iso_weekday, strip_district, weather_city, weather_region,
)
from loadlens.functions.vectors import (
    squared_distance_sql, squared_distance, nearest_centroid, collect_centroids, centroid_literal,
)

__all__ = [
    "half_even_div", "watts_to_units",
    "UNITS_PER_WATT", "UNITS_PER_CENT",
    "day_key", "iso_weekday", "strip_district", "weather_city", "weather_region",
    "squared_distance_sql", "squared_distance", "nearest_centroid", "collect_centroids",
    "centroid_literal",
]
