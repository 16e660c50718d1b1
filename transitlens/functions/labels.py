"""Canonical spellings for the labels the feeds send in free text.

Feeds write the same label in many ways (``TRAIN``, `` Bus``, ``march ``).
Every report groups and filters on the canonical spelling, so the mapping
lives here once.  Matching is by trimmed, lower-cased text; a value outside
the vocabulary is kept trimmed and lower-cased so that it still groups
consistently, and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicle modes used by ridership, fares and the satisfaction survey.
SERVICE_MODES = ("Bus", "Train", "Ferry", "Light Rail", "Metro")
RIDERSHIP_MODES = SERVICE_MODES + ("Unallocated",)

# Ticket types; CTP is payment by contactless bank card.
NAMED_CARDS = (
    "Adult",
    "CTP",
    "Senior/ Pensioner",
    "Concession",
    "School student",
    "Child/Youth",
    "Employee",
)
ALL_CARDS = NAMED_CARDS + ("Other",)
CONTACTLESS_CARD = "CTP"

# Service drivers of the customer satisfaction survey.
SERVICE_DRIVERS = (
    "Overall",
    "Timeliness",
    "Safety & Security",
    "Ticketing",
    "Convenience",
    "Accessibility",
    "Comfort",
    "Cleanliness",
    "Information",
    "Customer Service",
)
OVERALL_DRIVER = "Overall"

# English month names in calendar order; position + 1 is the month number.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Area-survey modes compared by the commute reports (stars are significant).
SURVEY_TRANSIT = "public transport"
SURVEY_TRANSIT_ALL = ("public transport", "public transport*", "public transport**")
SURVEY_CAR = "vehicle driver"

_WHITESPACE = " \t\n\r\f\u000b"


def as_column(c: Column | str) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Removes white space (spaces, tabs, CR, LF) from both ends."""
    return F.trim(as_column(c), F.lit(_WHITESPACE))


def folded(c: Column | str) -> Column:
    """Trimmed and lower-cased: the key used to compare labels."""
    return F.lower(strip(c))


def canonical(c: Column | str, vocabulary: tuple[str, ...]) -> Column:
    """The vocabulary's spelling of ``c`` when it matches ignoring case and
    surrounding white space; otherwise the trimmed, lower-cased text.
    The lookup is one literal map, built once per plan and probed per row."""
    key = folded(c)
    if not vocabulary:
        return key
    spellings = F.create_map(*[F.lit(x) for word in vocabulary for x in (word.lower(), word)])
    return F.coalesce(F.try_element_at(spellings, key), key)


def is_known(c: Column | str, vocabulary: tuple[str, ...]) -> Column:
    """True when ``c`` matches the vocabulary; NULL input gives false."""
    return F.coalesce(folded(c).isin([w.lower() for w in vocabulary]), F.lit(False))


def in_vocabulary(c: Column | str, words: tuple[str, ...]) -> Column:
    """Filter predicate: ``c`` matches one of ``words`` ignoring case and
    surrounding white space.  NULL is not a match."""
    return folded(c).isin([w.lower() for w in words])


def month_number(c: Column | str) -> Column:
    """1-12 for a month name in any case or padding, else NULL."""
    numbers = F.create_map(
        *[F.lit(x) for i, name in enumerate(MONTH_NAMES, start=1) for x in (name.lower(), i)]
    )
    return F.try_element_at(numbers, folded(c))


def mode(c: Column | str = "travel_mode") -> Column:
    return canonical(c, RIDERSHIP_MODES)


def card(c: Column | str = "card_type") -> Column:
    return canonical(c, ALL_CARDS)


def month(c: Column | str = "month") -> Column:
    return canonical(c, MONTH_NAMES)


def driver(c: Column | str = "service_driver") -> Column:
    return canonical(c, SERVICE_DRIVERS)
