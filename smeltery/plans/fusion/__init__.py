"""Sensor fusion: combine detections across sensors by location and time."""
