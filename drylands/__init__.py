"""Aridity and drought analytics on Spark.

Monthly weather-station readings go in; cleaned panels, the De Martonne
aridity index, the Standardized Precipitation Index, time-series features,
baselines, tree ensembles, forecasts with intervals, explanations and
evaluation tables come out.  Every operator is a ``DataFrame -> DataFrame``
function or an MLlib model, so the same code runs for four stations on a
laptop and for a national network on a cluster.
"""

__version__ = "0.1.0"
