"""Card-fraud feature engineering, training, scoring and monitoring on PySpark."""

__version__ = "0.1.0"
