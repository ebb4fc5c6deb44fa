"""Structured Streaming jobs that keep histories, forecasts and their health status up to date.

The jobs accept arbitrarily late data, and their results are independent of arrival order and
batch boundaries. All state is stored in ``ChangeLog``s, with one version committed per micro-batch,
so a job that is stopped at any point resumes without losing or duplicating rows.
"""
