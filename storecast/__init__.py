"""storecast: retail sales forecasting and promotion analysis on Spark.

The library turns three raw inputs -- point-of-sale tickets, the store master
extract and the promotion calendar -- into typed tables, daily series per store
and for the whole business, a US holiday calendar, per-series forecasts with
uncertainty bands, error metrics, and promotion overlays.  Every operator is a
function from DataFrames to DataFrames; nothing loops over stores on the
driver.  Only the coefficient fit of the forecast model runs in Python, on
executors, one group per series.
"""

__version__ = "0.1.0"
