"""Audit counts for the rows dropped during data preparation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions import registry
from domuscope.operators.communes import with_commune_names
from domuscope.profiles import (
    DEFAULT_LIMITS,
    STUDY_PROFILE,
    TRAINING_PROFILE,
    OutlierLimits,
)


def count_dropped_by_commune(
    lines: DataFrame, indicators: DataFrame, limits: OutlierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count house and apartment lines per commune, broken down by the first filter that drops them."""
    on_built_ground = F.col(C.LAND_USE).isin(*C.BUILT_GROUND)
    in_range = registry.in_price_range(limits)
    price_conditions = {
        "n_no_price": F.col(C.PRICE).isNull(),
        "n_out_of_range": ~in_range,
        "n_kept": in_range,
    }
    counts_df = (
        lines.filter(registry.is_residential())
        .groupBy(C.COMMUNE)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~on_built_ground).alias("n_other_use"),
            F.count_if(F.col(C.LAND_USE).isNull()).alias("n_no_use"),
            F.count_if(on_built_ground).alias("n_dwelling_lines"),
            *[
                F.count_if(on_built_ground & condition).alias(name)
                for name, condition in price_conditions.items()
            ],
        )
    )
    is_known_commune = F.col("known_commune")
    return with_commune_names(counts_df, indicators).select(
        C.COMMUNE,
        C.COMMUNE_NAME,
        "n_lines",
        "n_other_use",
        "n_no_use",
        F.when(is_known_commune, 0)
        .otherwise(F.col("n_dwelling_lines"))
        .alias("n_unknown_commune"),
        *[
            F.when(is_known_commune, F.col(name)).otherwise(0).alias(name)
            for name in price_conditions
        ],
    )


def compute_funnel(
    lines: DataFrame, indicators: DataFrame, limits: OutlierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows and sales remaining after each stage of the training and study profiles.

    The lines are scanned once. Rows are counted per sale, and a sale remains at a stage if and only
    if its count is positive, which avoids a separate distinct count for each stage.
    """
    stages = [
        (profile, stage, stage_no, count_expr)
        for profile, count_exprs in _stage_count_exprs(limits).items()
        for stage_no, (stage, count_expr) in enumerate(count_exprs.items(), start=1)
    ]
    sale_counts_df = (
        with_commune_names(_count_lines_per_dwelling(lines), indicators)
        .groupBy(C.SALE)
        .agg(
            *[
                count_expr.alias(f"{profile}_{stage}")
                for profile, stage, _, count_expr in stages
            ]
        )
    )
    stage_totals = [
        F.struct(
            F.lit(profile).alias("profile"),
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            F.coalesce(F.sum(f"{profile}_{stage}"), F.lit(0)).alias("n_rows"),
            F.count_if(F.col(f"{profile}_{stage}") > 0).alias("n_sales"),
        )
        for profile, stage, stage_no, _ in stages
    ]
    return sale_counts_df.agg(F.array(*stage_totals).alias("stages")).select(
        F.inline("stages")
    )


def _count_lines_per_dwelling(lines: DataFrame) -> DataFrame:
    """Count lines per training-profile dwelling, grouping non-dwelling lines by sale and type.

    ``n_streets`` is the number of dwellings that the row represents under the study profile.
    """
    is_dwelling = registry.is_dwelling()
    is_eligible = F.col("ordinary")
    grouping_exprs = {
        "dwelling": F.when(is_dwelling, F.struct(*TRAINING_PROFILE.dwelling_columns)),
        "ordinary": registry.is_premises() & registry.is_market_sale(),
        C.STREET: F.when(is_dwelling, F.col(C.STREET)),
    }
    return (
        lines.withColumns(grouping_exprs)
        .groupBy(C.SALE, C.TYPE, *grouping_exprs)
        .count()
        .groupBy(C.SALE, C.TYPE, "dwelling")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(F.when(is_eligible, F.col("count"))).alias("n_ordinary"),
            F.count_if(is_eligible).alias("n_streets"),
        )
        .withColumns({name: F.col("dwelling")[name] for name in (C.COMMUNE, C.PRICE)})
    )


def _stage_count_exprs(limits: OutlierLimits) -> dict[str, dict[str, Column]]:
    """Return aggregate expressions that count a sale's remaining rows, keyed by profile and stage."""
    is_dwelling = F.col("dwelling").isNotNull()
    is_known_commune = F.col("known_commune")

    def build_stage_counts(
        is_included: Column, line_count: Column, dwelling_count: Column
    ) -> dict[str, Column]:
        row_counts = {
            "eligible": line_count,
            "dwelling_lines": F.when(is_dwelling, line_count),
            "dwellings": F.when(is_dwelling, dwelling_count),
            "enriched": F.when(is_known_commune, dwelling_count),
            "priced": F.when(
                is_known_commune & F.col(C.PRICE).isNotNull(), dwelling_count
            ),
            "in_range": F.when(
                is_known_commune & registry.in_price_range(limits), dwelling_count
            ),
        }
        included_counts = {
            stage: F.when(is_included, F.sum(count))
            for stage, count in row_counts.items()
        }
        return {"lines": F.sum("n_lines"), **included_counts}

    has_single_type = registry.dwelling_type_count() == 1
    return {
        TRAINING_PROFILE.name: build_stage_counts(
            F.lit(True), F.col("n_lines"), F.lit(1)
        ),
        STUDY_PROFILE.name: build_stage_counts(
            has_single_type, F.col("n_ordinary"), F.col("n_streets")
        ),
    }
