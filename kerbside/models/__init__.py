"""Models for clustering, severity prediction, daily forecasts and hotspot risk."""
