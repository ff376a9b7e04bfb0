"""Fitted models and resampling estimates, computed from counts that Spark aggregates beforehand."""
