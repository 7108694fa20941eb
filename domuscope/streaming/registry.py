"""Streaming queries over incoming registry files. Read their output with ``sources.tables.read_table``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from domuscope import columns as C
from domuscope.functions import registry
from domuscope.functions.statistics import stable_sum
from domuscope.operators.cleaning import split_date
from domuscope.operators.communes import with_indicators
from domuscope.operators.conversion import conform_to_schema, cast_lines
from domuscope.profiles import (
    DEFAULT_LIMITS,
    STUDY_PROFILE,
    TRAINING_PROFILE,
    OutlierLimits,
)
from domuscope.schemas import LINES
from domuscope.sources.registry_csv import RegistryFileSet, get_rejected_lines
from domuscope.sources.tables import VersionedTable
from domuscope.streaming.releases import track_latest_releases
