"""Load, validate, model and forecast a shop's price history with Spark."""

__version__ = "0.1.0"
