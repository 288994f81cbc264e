"""Turn payment events into a versioned, auditable history with Spark."""

__version__ = "0.1.0"
