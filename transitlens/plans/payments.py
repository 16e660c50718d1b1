"""How people pay: card-type shares and contactless adoption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import CONTACTLESS_CARD, NAMED_CARDS, SERVICE_MODES
from transitlens.operators import shares
from transitlens.sources.typed import named_cards_only, service_modes_only


def card_type_share(trips: DataFrame, year: int | None = None, within_scope: bool = False) -> DataFrame:
    """Trips per card type for the service modes, as a share (4 places).
    By default over all years with the whole table (every mode) as the
    denominator; ``year`` restricts the rows, and ``within_scope`` divides
    by the kept rows' own total."""
    keep = F.col("travel_mode").isin(list(SERVICE_MODES))
    if year is not None:
        keep = keep & (F.col("year") == year)
        if within_scope:
            trips = trips.where(F.col("year") == year)
    return (
        shares.share_of_kept(
            trips, ["card_type"], "trips", keep, places=4, total_name="total_trips", whole_table=not within_scope
        )
        .select("card_type", "total_trips", "share_pct")
        .orderBy(F.col("share_pct").desc())
    )


def card_type_trend(trips: DataFrame) -> DataFrame:
    """Trips per year and named card for the service modes, as a share of
    every trip in the table."""
    keep = F.col("travel_mode").isin(list(SERVICE_MODES)) & F.col("card_type").isin(list(NAMED_CARDS))
    return (
        shares.share_of_kept(trips, ["year", "card_type"], "trips", keep, places=4, total_name="total_trips")
        .select("year", "card_type", "total_trips", "share_pct")
        .orderBy(F.col("year"), F.col("share_pct").desc())
    )


def card_share_within_mode(trips: DataFrame) -> DataFrame:
    """Each card type's share of its year and mode's trips (2 places)."""
    return shares.share_of_total(
        service_modes_only(trips),
        ["year", "travel_mode", "card_type"],
        "trips",
        places=2,
        total_name="trips",
        within=["year", "travel_mode"],
    ).select("year", "travel_mode", "card_type", "trips", "share_pct")


def contactless_adoption(
    trips: DataFrame, card: str = CONTACTLESS_CARD, keys: tuple[str, ...] = ("year", "travel_mode")
) -> DataFrame:
    """Trips paid with ``card`` against all named-card trips of the service
    modes, per ``keys``; the ratio is a fraction to 3 places."""
    kept = named_cards_only(service_modes_only(trips))
    return (
        shares.subset_ratio(
            kept,
            list(keys),
            "trips",
            F.col("card_type") == card,
            part_name="contactless_trips",
            total_name="total_trips",
            ratio_name="contactless_ratio",
            places=3,
        )
        .select(*keys, "contactless_trips", "total_trips", "contactless_ratio")
        .orderBy(F.col("contactless_ratio").desc())
    )


def contactless_adoption_by_year(trips: DataFrame, card: str = CONTACTLESS_CARD) -> DataFrame:
    return contactless_adoption(trips, card, keys=("year",))
