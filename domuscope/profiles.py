"""Data preparation settings and the two standard profiles."""

from dataclasses import dataclass

from domuscope import columns as C

SEED = 42
TEST_SHARE = 0.2


@dataclass(frozen=True)
class OutlierLimits:
    """Outlier thresholds. Both price bounds are exclusive; rooms and land area are capped."""

    min_price: float = 1_000.0
    max_price: float = 1_300_000.0
    max_rooms: int = 10
    max_land: float = 6_000.0


@dataclass(frozen=True)
class PreparationProfile:
    """Settings for building a modelling table from registry lines.

    Attributes:
        eligible_only: Keep only ordinary sales that do not mix houses and apartments.
        by_street: Treat lines that differ only in their street as separate dwellings.
        zero_land_sums: Set a land sum to 0 instead of null when the sale has no land of that class.
        calendar: The date part columns that replace the date.
        zones: The number of location clusters for a model.
        features: The model's feature columns, in order.
        keep_landless: Also count lines without a land use as dwellings; most apartments have none.
        single_dwelling: Keep only sales of exactly one dwelling, so the sale price is that dwelling's price.
        parcel_area: Compute land sums from the outbuildings' own land area. By default they use the
            land area of the sale's dwellings, counted once per outbuilding line.
    """

    name: str
    eligible_only: bool
    by_street: bool
    zero_land_sums: bool
    calendar: tuple[str, ...]
    zones: int
    features: tuple[str, ...]
    keep_landless: bool = False
    single_dwelling: bool = False
    parcel_area: bool = False
    limits: OutlierLimits = OutlierLimits()

    @property
    def dwelling_columns(self) -> tuple[str, ...]:
        """The columns that uniquely identify a dwelling within a sale."""
        base_cols = (C.TYPE, C.DATE, C.PRICE, C.COMMUNE, *C.COORDINATES, C.ROOMS)
        return (
            *base_cols,
            C.BUILT_AREA,
            C.LAND_AREA,
            *([C.STREET] if self.by_street else []),
        )


DEFAULT_LIMITS = OutlierLimits()

# Price model features: property attributes, sale date, commune indicators and location zone.
PRICE_FEATURES = (
    C.TYPE,
    C.COMMUNE,
    C.ROOMS,
    C.BUILT_AREA,
    C.LAND_AREA,
    C.GARDEN,
    C.FARMLAND,
    C.AMENITY_LAND,
    C.OTHER_LAND,
    C.YEAR,
    C.MONTH,
    C.GRADUATES,
    C.INCOME,
    C.ACTIVITY,
    C.DOCTORS,
    C.SCHOOLS,
    C.PUBLIC_TRANSPORT,
    C.CLUSTER,
)

TRAINING_PROFILE = PreparationProfile(
    name="training",
    eligible_only=False,
    by_street=False,
    zero_land_sums=False,
    calendar=(C.YEAR, C.MONTH),
    zones=400,
    features=PRICE_FEATURES,
)

STUDY_PROFILE = PreparationProfile(
    name="study",
    eligible_only=True,
    by_street=True,
    zero_land_sums=True,
    calendar=(C.YEAR, C.MONTH, C.PERIOD),
    zones=500,
    features=tuple(name for name in PRICE_FEATURES if name != C.YEAR),
)
