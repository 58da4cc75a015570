"""Fitted models: the dropout classifier, student profiles and engagement forecasts."""
