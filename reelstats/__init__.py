"""Movie-rating analytics on Spark: cleaning, features, profiles, splits and rating models."""

__version__ = "0.1.0"
