"""Sale-level operators for eligibility, land areas and outbuildings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions import registry
from domuscope.functions.hashing import hash_bucket
from domuscope.operators.joins import split_runs
from domuscope.runtime import materialize


def classify_sale_eligibility(lines: DataFrame) -> DataFrame:
    """Return one row per sale with its market study ``status``: eligible, or the reason for exclusion."""
    sales = lines.groupBy(C.SALE).agg(
        F.count("*").alias("n_lines"),
        registry.dwelling_type_count().alias("n_dwelling_types"),
        F.count_if(registry.is_premises() & registry.is_market_sale()).alias(
            "n_ordinary"
        ),
    )
    n_types = F.col("n_dwelling_types")
    n_ordinary = F.col("n_ordinary")
    status = (
        F.when(n_types == 0, "no_dwelling")
        .when(n_types > 1, "mixed_types")
        .when(n_ordinary == 0, "other_nature")
        .otherwise("eligible")
    )
    n_eligible_lines = F.when(n_types == 1, n_ordinary).otherwise(0)
    return sales.withColumns(
        {"n_eligible_lines": n_eligible_lines, "status": status}
    ).drop(n_ordinary)


def sum_outbuilding_land(lines: DataFrame) -> DataFrame:
    """Sum the outbuildings' own land area in each of the four land classes, per sale with a dwelling."""
    land_class = F.when(registry.is_outbuilding(), registry.land_class())
    land_sums = [
        F.sum(F.when(land_class == name, F.col(C.LAND_AREA))).alias(name)
        for name in C.LAND_SUMS
    ]
    return (
        lines.filter(registry.is_premises())
        .groupBy(C.SALE)
        .agg(
            F.bool_or(registry.is_dwelling()).alias("has_dwelling"),
            F.count_if(registry.is_outbuilding()).alias("n_outbuilding_lines"),
            *land_sums,
        )
        .filter("has_dwelling")
        .drop("has_dwelling")
    )


def join_dwellings_to_outbuildings(
    lines: DataFrame, tile_side: int = 1_024
) -> DataFrame:
    """Left join each dwelling to the outbuilding lines of its sale.

    Large sales are salted into tiles of about ``tile_side`` dwellings by ``tile_side`` lines to
    spread the join across tasks. Use this to inspect sales; the land sums are computed without
    enumerating these pairs.
    """
    dwelling_cols = (C.TYPE, C.ROOMS, C.BUILT_AREA, C.LAND_AREA)
    dwellings = (
        lines.filter(registry.is_dwelling()).select(C.SALE, *dwelling_cols).distinct()
    )
    outbuildings = (
        lines.filter(registry.is_outbuilding())
        .groupBy(
            C.SALE,
            F.col(C.LAND_USE).alias("outbuilding_use"),
            F.col(C.LAND_AREA).alias("outbuilding_land"),
        )
        .agg(F.count("*").alias("copies"))
    )
    large_sales = materialize(_compute_tile_grids(dwellings, outbuildings, tile_side))

    def add_salt_keys(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        """Hash each row to one bucket on ``hash_axis`` and copy it to every bucket on ``replicate_axis``."""
        with_grid = df.join(large_sales, C.SALE, "left").fillna(
            1, [hash_axis, replicate_axis]
        )
        return with_grid.withColumn(
            f"{hash_axis}_no", hash_bucket(F.col(hash_axis), *df.columns)
        ).withColumn(
            f"{replicate_axis}_no",
            F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
        )

    left = add_salt_keys(dwellings, "down", "across")
    right = add_salt_keys(
        split_runs(outbuildings, "copies", tile_side), "across", "down"
    )
    is_matched = F.col("copies").isNotNull()
    return (
        left.join(
            right.drop("down", "across"), [C.SALE, "down_no", "across_no"], "left"
        )
        # Hashing can leave one of several tiles empty, which does not mean the sale has no outbuildings.
        .filter(is_matched | (F.col("across") == 1))
        .withColumn("copy", F.explode_outer(F.sequence(F.lit(1), "copies")))
        .withColumn("has_outbuilding", is_matched)
        .select(
            C.SALE,
            *dwelling_cols,
            "has_outbuilding",
            "outbuilding_use",
            "outbuilding_land",
        )
    )


def _compute_tile_grids(
    dwellings: DataFrame, outbuildings: DataFrame, tile_side: int
) -> DataFrame:
    """Return the grid dimensions, ``down`` and ``across``, of each sale that needs more than one tile."""

    def count_tiles(size_col: str) -> Column:
        return F.greatest(F.ceil(F.sum(size_col) / tile_side), F.lit(1)).cast("int")

    sizes = dwellings.select(C.SALE, F.lit(1).alias("dwellings")).unionByName(
        outbuildings.select(C.SALE, "copies"), allowMissingColumns=True
    )
    return (
        sizes.groupBy(C.SALE)
        .agg(
            count_tiles("dwellings").alias("down"),
            count_tiles("copies").alias("across"),
        )
        .filter(F.greatest("down", "across") > 1)
    )
