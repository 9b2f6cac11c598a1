"""firedamp: gas-sensor telemetry analytics on Apache Spark.

Profiles and cleans methane readings from mine gas sensors, measures how
battery level, temperature and calibration age affect them, fits and compares
linear, random-forest, gradient-boosted and seasonal models, grades every
reading and request for drift, uncertainty and reliability, and produces
hourly forecasts for a whole fleet of sensors.

Every operator is a DataFrame-in, DataFrame-out function; the ``plans``
package wires them into jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
