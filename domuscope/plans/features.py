"""Feature engineering for the regressors, from prepared sales and price requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domuscope import columns as C
from domuscope.functions.parsing import parse_date
from domuscope.ml.preprocessing import MeanImputer
from domuscope.ml.zones import Zones
from domuscope.operators.cleaning import split_date, cap_and_log_transform
from domuscope.operators.communes import with_indicators
from domuscope.operators.splits import mark_test_sales, get_training_rows
from domuscope.profiles import DEFAULT_LIMITS, OutlierLimits
from domuscope.runtime import materialize


def build_labelled_examples(
    prepared_df: DataFrame, zones: Zones, features: Sequence[str]
) -> DataFrame:
    """Materialize the sale ID, train/test flag, price and features of each prepared row."""
    examples = mark_test_sales(zones.transform(prepared_df))
    return materialize(examples.select(C.SALE, C.IS_TEST, C.PRICE, *features))


def build_feature_table(
    prepared_df: DataFrame, zones: Zones, features: Sequence[str], imputer_path: str
) -> DataFrame:
    """Run :func:`build_labelled_examples` and impute missing features with the training set means.

    The fill values and the feature order are saved to ``imputer_path``.
    """
    examples = build_labelled_examples(prepared_df, zones, features)
    imputer = MeanImputer(features).fit(get_training_rows(examples))
    imputer.save(imputer_path)
    return imputer.transform(examples)


def prepare_requests(
    requests: DataFrame, indicators: DataFrame, limits: OutlierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Prepare validated requests with the same indicators, date parts, caps and log transforms as sales.

    No request is dropped: those in an unknown commune get null indicators.
    """
    parsed = requests.withColumn(C.DATE, parse_date(F.col(C.DATE))).fillna(
        0, list(C.LAND_SUMS)
    )
    enriched = with_indicators(
        split_date(parsed, (C.YEAR, C.MONTH)), indicators, "left"
    )
    return cap_and_log_transform(enriched, limits)
