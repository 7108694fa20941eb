"""Access to a folder of Parquet input tables by their standard names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from domuscope.functions.registry import is_residential
from domuscope.operators.conversion import cast_lines


@dataclass(frozen=True)
class DataFolder:
    """Reader for the input tables in ``folder``, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def raw_lines(self) -> DataFrame:
        """Return the raw registry lines, with numbers and dates as strings."""
        return self.table("mutation_lines")

    def lines(self) -> DataFrame:
        """Return the registry lines with numbers and dates parsed."""
        return cast_lines(self.raw_lines())

    def residential_lines(self) -> DataFrame:
        """Return the typed lines for houses and apartments, including duplicates."""
        return self.lines().filter(is_residential())

    def revisions(self) -> DataFrame:
        return self.table("mutation_revisions")

    def indicators(self) -> DataFrame:
        return self.table("commune_indicators")

    def requests(self) -> DataFrame:
        return self.table("price_requests")

    def zone_centres(self) -> DataFrame:
        return self.table("zone_centres")
