"""Serving layer: queries for users and dashboards."""
