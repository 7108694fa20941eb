"""Predicates and per-sale aggregates over typed registry rows, shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.profiles import DEFAULT_LIMITS, OutlierLimits


def is_residential() -> Column:
    """Check whether the row is a house or an apartment."""
    return F.col(C.TYPE).isin(C.HOUSE, C.APARTMENT)


def is_outbuilding() -> Column:
    return F.col(C.TYPE) == C.OUTBUILDING


def is_premises() -> Column:
    """Check whether the row is a house, an apartment or an outbuilding, not a shop or bare land."""
    return F.col(C.TYPE).isin(C.HOUSE, C.APARTMENT, C.OUTBUILDING)


def is_dwelling(keep_landless: bool = False) -> Column:
    """Check whether the row is a house or an apartment on built land.

    The registry repeats a dwelling once per land use; this selects the row that represents the
    dwelling itself.
    """
    land_use = F.col(C.LAND_USE)
    on_built_ground = land_use.isin(*C.BUILT_GROUND)
    return is_residential() & (
        on_built_ground | land_use.isNull() if keep_landless else on_built_ground
    )


def is_market_sale() -> Column:
    """Check whether the row belongs to a market sale, not an expropriation or similar transfer."""
    return F.col(C.NATURE).isin(*C.ORDINARY_NATURES)


def in_price_range(limits: OutlierLimits = DEFAULT_LIMITS) -> Column:
    """Check whether the price is within ``limits``, excluding nominal amounts and whole-estate sales."""
    price = F.col(C.PRICE)
    return (price > limits.min_price) & (price < limits.max_price)


def land_class() -> Column:
    """Map the row's land use to the name of its total-area column, or null if the land use is null."""
    land_use = F.col(C.LAND_USE)
    cases = [F.when(land_use == code, name) for code, name in C.LAND_SUM_OF_USE.items()]
    return F.coalesce(*cases, F.when(land_use.isNotNull(), C.OTHER_LAND))


def dwelling_type_count() -> Column:
    """Aggregate: count the distinct dwelling types (0 to 2) without the shuffle of a distinct count."""
    # The two type codes occupy different bits, so they can be combined into a bitmask.
    type_mask = F.bit_or(F.when(is_residential(), F.col(C.TYPE)).otherwise(0))
    return F.bit_count(type_mask)
