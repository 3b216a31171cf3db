"""Forecasting and ML models. Spark aggregates the events; models only consume the aggregates."""
