"""Keys, calendar and place-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of a district name ("district" in Chinese place names).
DISTRICT_SUFFIX = "區"
# Characters trimmed from place names: ASCII white space and the ideographic space.
WHITE_SPACE = " \t\r\n　"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_key(user_id: str | Column, date: str | Column) -> Column:
    """String key ``<user>_<yyyyMMdd>`` of a household-day."""
    return F.concat_ws("_", _c(user_id).cast("string"), F.date_format(_c(date), "yyyyMMdd"))


def iso_weekday(date: str | Column) -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (``dayofweek`` starts on Sunday)."""
    return (F.weekday(_c(date)) + 1).cast("int")


def trim_space(col: str | Column) -> Column:
    """Trim ASCII and ideographic white space from both ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def strip_district(col: str | Column) -> Column:
    """A household district reduced to the weather region form.

    White space is trimmed, then the district suffix at either end.
    """
    return F.btrim(trim_space(col), F.lit(DISTRICT_SUFFIX))


def weather_city(area: str | Column) -> Column:
    """City part of a weather area ``<city>-<region>``: text before the first '-'."""
    a = _c(area)
    return F.when(a.isNull(), None).otherwise(F.substring_index(a, "-", 1))


def weather_region(area: str | Column) -> Column:
    """Region part of a weather area: text after the first '-'."""
    a = _c(area)
    pos = F.instr(a, "-")
    return F.when(pos > 0, a.substr(pos + 1, F.length(a))).otherwise(F.lit(None).cast("string"))
