"""Scheduled jobs for the medallion pipeline, from Bronze through Silver to Gold."""
