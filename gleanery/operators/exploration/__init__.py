"""Exploratory statistics that provide the chart data for reports."""
