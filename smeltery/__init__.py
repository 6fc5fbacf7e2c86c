"""Bronze, Silver and Gold tables from change-data-capture records, built on PySpark."""

__version__ = "0.1.0"
