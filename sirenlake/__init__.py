"""A Spark data lake (bronze, silver, gold) for emergency calls, crime reports and census data."""

__version__ = "0.1.0"
