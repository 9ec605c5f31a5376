"""Hourly load forecasting and alert backtesting for fleets of electricity meters, on Apache Spark."""

__version__ = "0.1.0"
