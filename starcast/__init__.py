"""Feature engineering and star-rating prediction for a review site, on Spark."""

__version__ = "0.1.0"
