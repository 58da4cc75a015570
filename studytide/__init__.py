"""Learning analytics on Apache Spark: features, dropout risk, profiles, forecasts and monitoring."""

__version__ = "0.2.0"
