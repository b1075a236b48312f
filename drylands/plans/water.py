"""Jobs: the climatic water balance and the drought index built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drylands.operators import water_balance as wb
from drylands.operators.cleaning import clean_pipeline
from drylands.plans.observations import panel
from drylands.sources.tables import read_table


def climatic_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station month's potential evapotranspiration and the balance of rain against it."""
    return wb.water_balance(clean_pipeline(panel(spark, data_dir)), read_table(spark, data_dir, "stations"))


def spei(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Standardized Precipitation Evapotranspiration Index at 3, 6 and 12 months."""
    return wb.add_spei(climatic_water_balance(spark, data_dir))
