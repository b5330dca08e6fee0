"""Drone position tracking on Spark: geofencing, retention, silence detection and live views."""
