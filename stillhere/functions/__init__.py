"""Expressions for dates, keys and the retention model, plus numerical helpers used by model fitting tasks."""
