"""Loading, modelling and analysis of music listening history on Apache Spark."""

__version__ = "0.1.0"
