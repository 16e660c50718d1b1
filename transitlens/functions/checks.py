"""Row checks for the hourly passenger counts.

The hourly feed mixes valid counts with debris left by reshaping a wide
sheet: a header or a fraction of a day in the mode column, a mode name in
the count column.  A row is accepted only when all three checks pass; the
first failed check names the rejection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.labels import SERVICE_MODES, as_column, canonical, in_vocabulary, strip
from transitlens.operators.quality import first_failure

WHOLE_COUNT = r"^[0-9]+(\.0+)?$"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

BAD_MODE = "bad_mode"
BAD_COUNT = "bad_count"
BAD_TIME = "bad_time"


def mode_ok(mode: Column | str = "mode") -> Column:
    return F.coalesce(in_vocabulary(mode, SERVICE_MODES), F.lit(False))


def count_ok(trips: Column | str = "trips") -> Column:
    return F.coalesce(strip(trips).rlike(WHOLE_COUNT), F.lit(False))


def time_ok(travel_time: Column | str = "travel_time") -> Column:
    return F.coalesce(as_column(travel_time).rlike(CLOCK_TIME), F.lit(False))


def hourly_rules(mode="mode", trips="trips", travel_time="travel_time") -> list[tuple[str, Column]]:
    """The checks in the order they are applied."""
    return [(BAD_MODE, mode_ok(mode)), (BAD_COUNT, count_ok(trips)), (BAD_TIME, time_ok(travel_time))]


def hourly_reason(mode="mode", trips="trips", travel_time="travel_time") -> Column:
    """The first failed check, or NULL when the row is valid."""
    return first_failure(hourly_rules(mode, trips, travel_time))


def whole_count(trips: Column | str = "trips") -> Column:
    """The whole number written in an accepted count ('12300.0' -> 12300)."""
    return F.regexp_extract(strip(trips), r"^([0-9]+)", 1).try_cast("long")


def second_of_day(travel_time: Column | str = "travel_time") -> Column:
    parts = F.split(as_column(travel_time), ":")
    return (
        parts.getItem(0).try_cast("int") * 3600
        + parts.getItem(1).try_cast("int") * 60
        + parts.getItem(2).try_cast("int")
    )


def hour_of(travel_time: Column | str = "travel_time") -> Column:
    return F.split(as_column(travel_time), ":").getItem(0).try_cast("int")


def service_mode(mode: Column | str = "mode") -> Column:
    return canonical(mode, SERVICE_MODES)
