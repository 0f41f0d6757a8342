"""Batch price forecasting for all products, and tools for evaluating forecast error."""
