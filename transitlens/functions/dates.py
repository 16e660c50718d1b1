"""Day-first calendar dates sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.labels import as_column, strip

DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(text: Column | str) -> Column:
    """``d/M/yyyy`` with one- or two-digit day and month and a four-digit
    year.  Other shapes and impossible dates (31/02/2020) give NULL."""
    t = strip(text)
    return F.when(t.rlike(DAY_FIRST_SHAPE), F.try_to_date(t, "d/M/yyyy"))


def clean_name(text: Column | str) -> Column:
    """White space (CR included) removed from both ends; empty becomes NULL."""
    t = strip(as_column(text))
    return F.when(F.length(t) > 0, t)
