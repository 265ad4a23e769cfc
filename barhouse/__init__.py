"""A Spark data warehouse that builds daily metrics from market price bar archives and quotes."""

__version__ = "0.1.0"
