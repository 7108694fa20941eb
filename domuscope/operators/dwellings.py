"""Extraction of distinct dwellings from registry lines.

The registry has a line for each premises and land use of a sale, with many duplicates. Whether a
dwelling is kept, and how much land it has, depends on the rest of its sale. There are three steps:

1. Deduplicate the lines. Duplicates are combined map-side, and the shuffle key includes all
   dwelling columns, so neither heavily duplicated lines nor very large sales cause skew.
2. Aggregate by sale to compute its exclusion flag and land sums.
3. Join the aggregates back onto the dwellings with a salted join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions import registry
from domuscope.functions.statistics import stable_sum
from domuscope.operators.joins import compute_salt, salted_join, salt_bitmask
from domuscope.profiles import PreparationProfile


def find_dwellings(lines: DataFrame, profile: PreparationProfile) -> DataFrame:
    """Return one row per distinct dwelling in the sales that pass the filters of ``profile``."""
    deduplicated_df = _deduplicate_dwellings(
        lines.filter(registry.is_residential()), profile
    )
    return _join_sale_aggregates(deduplicated_df, profile, {}).select(
        C.SALE, "dwelling.*"
    )


def dwellings_with_land(lines: DataFrame, profile: PreparationProfile) -> DataFrame:
    """Return the rows of :func:`find_dwellings`, each with the four land sums of its sale.

    A land sum is the total land area of the sale's dwellings multiplied by the number of
    outbuilding lines in that land class, or null if there are none. The land area of a dwelling
    listed under two land-use labels is counted twice.
    """
    is_outbuilding = registry.is_outbuilding() & _is_eligible(profile)
    grouping_exprs = {
        "label": F.when(_is_eligible_dwelling(profile), F.col(C.LAND_USE_LABEL)),
        "land_class": F.when(is_outbuilding, registry.land_class()),
    }
    if profile.parcel_area:
        grouping_exprs["own_land"] = F.when(is_outbuilding, F.col(C.LAND_AREA))
    deduplicated_df = _deduplicate_dwellings(
        lines.filter(registry.is_premises()), profile, **grouping_exprs
    )
    sum_exprs = {name: _land_sum(name, profile) for name in C.LAND_SUMS}
    # Keep the salt column while deduplicating across land-use labels to avoid an extra shuffle.
    dwellings_df = _join_sale_aggregates(deduplicated_df, profile, sum_exprs).distinct()
    return dwellings_df.select(C.SALE, "dwelling.*", *C.LAND_SUMS)


def _is_eligible(profile: PreparationProfile) -> Column:
    return registry.is_market_sale() if profile.eligible_only else F.lit(True)


def _is_eligible_dwelling(profile: PreparationProfile) -> Column:
    return registry.is_dwelling(profile.keep_landless) & _is_eligible(profile)


def _deduplicate_dwellings(
    lines: DataFrame, profile: PreparationProfile, **grouping_exprs: Column
) -> DataFrame:
    """Deduplicate dwellings and count the other lines, per sale, type and ``grouping_exprs``."""
    dwelling = F.when(
        _is_eligible_dwelling(profile), F.struct(*profile.dwelling_columns)
    )
    counts_df = (
        lines.filter(F.col(C.SALE).isNotNull())
        .withColumns({"dwelling": dwelling, **grouping_exprs})
        .groupBy(C.SALE, C.TYPE, "dwelling", *grouping_exprs)
        .agg(F.count_if(F.col("dwelling").isNull()).alias("other_lines"))
    )
    # This changes no values. Making the dwelling depend on the count blocks predicate pushdown below
    # the shuffle, so both downstream branches reuse the exchange instead of scanning the lines twice.
    return counts_df.withColumn(
        "dwelling", F.when(F.col("other_lines") == 0, F.col("dwelling"))
    )


def _land_sum(land_class: str, profile: PreparationProfile) -> Column:
    class_line_count = F.when(F.col("land_class") == land_class, F.col("other_lines"))
    if profile.parcel_area:
        return F.sum(class_line_count * F.col("own_land"))
    return F.sum(class_line_count) * stable_sum(F.col("dwelling")[C.LAND_AREA])


def _is_excluded(profile: PreparationProfile) -> Column:
    is_excluded = F.lit(False)
    if profile.eligible_only:
        is_excluded |= registry.dwelling_type_count() > 1
    if profile.single_dwelling:
        is_excluded |= F.min("dwelling") != F.max("dwelling")
    return is_excluded


def _join_sale_aggregates(
    deduplicated_df: DataFrame,
    profile: PreparationProfile,
    sum_exprs: dict[str, Column],
) -> DataFrame:
    """Return the dwellings of non-excluded sales, with their salt and ``sum_exprs`` aggregated by sale."""
    is_dwelling = F.col("dwelling").isNotNull()
    salted_df = deduplicated_df.withColumn("salt", compute_salt(F.col("dwelling")))
    sale_aggregates_df = salted_df.groupBy(C.SALE).agg(
        salt_bitmask(F.when(is_dwelling, F.col("salt"))),
        F.when(_is_excluded(profile), True).alias("refused"),
        *[sum_expr.alias(name) for name, sum_expr in sum_exprs.items()],
    )
    non_null_aggregates_df = sale_aggregates_df.dropna(
        how="all", subset=["refused", *sum_exprs]
    )
    dwellings_df = salted_df.filter(is_dwelling).select(C.SALE, "salt", "dwelling")
    joined_df = salted_join(dwellings_df, non_null_aggregates_df, C.SALE, "salt")
    return joined_df.filter(F.col("refused").isNull()).drop("refused")
