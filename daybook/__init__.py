"""Daily PySpark warehouse jobs for market prices, forecasts and web sessions."""

__version__ = "0.1.0"
