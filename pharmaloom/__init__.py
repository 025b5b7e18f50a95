"""PySpark jobs that turn a messy drug catalogue into audited tables and classifiers."""

__version__ = "0.1.0"
