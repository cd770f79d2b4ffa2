"""Usage metering, pricing and invoicing on Apache Spark."""

__version__ = "0.1.0"
