"""An event lakehouse on PySpark: from raw topics through bronze, silver and gold to analytics."""

__version__ = "0.1.0"
