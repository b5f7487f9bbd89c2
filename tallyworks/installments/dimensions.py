"""The five dimension tables referenced by a contract's foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.lookups import find_hot_keys, salted_left_join
from tallyworks.sources.contract_index import read_indexed

DIMENSION_TABLES = ("merchants", "buyers", "phones", "brands", "colors")


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables, each with one row per ID."""

    merchants: DataFrame
    buyers: DataFrame
    phones: DataFrame
    brands: DataFrame
    colors: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, index_dir: str = ""
    ) -> Dimensions:
        """Read the tables from `data_dir`, using the contract index for buyers if one is given."""
        return cls(
            *(
                read_indexed(spark, data_dir, index_dir, name)
                for name in DIMENSION_TABLES
            )
        )

    def join_to(self, plans: DataFrame) -> DataFrame:
        """Left join all dimensions to `plans`, adding `<key>_found` flags (null if unmatched).

        No broadcast hint is used, so Spark only broadcasts tables that are small enough. The buyers
        table grows with the contracts and may need a shuffle, so its hot keys are salted.
        """
        dimensions_by_key = {
            "client_id": self.buyers,
            "merchant_id": self.merchants,
            "phone_id": self.phones,
            "brand_id": self.brands,
            "color_id": self.colors,
        }
        hot_keys = {"client_id": find_hot_keys(plans, ["client_id"])}
        for join_key, dimension in dimensions_by_key.items():
            flagged = dimension.withColumn(f"{join_key}_found", F.lit(True))
            plans = salted_left_join(
                plans, flagged, [join_key], hot_keys.get(join_key, [])
            )
        return plans
