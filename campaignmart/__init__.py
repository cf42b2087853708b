"""Transform raw fundraising tables into validated reporting tables and reports with Apache Spark."""

__version__ = "0.1.0"
