"""Retail analytics on Spark: reports, forecasts and customer models from raw point-of-sale exports."""

__version__ = "0.1.0"
