"""Tests for the volume of data that jobs shuffle and write."""
