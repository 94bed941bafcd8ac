"""Turn coded tables into chat datasets on Spark, then audit and sample them."""

__version__ = "0.1.0"
