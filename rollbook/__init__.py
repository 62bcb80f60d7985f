"""Course registration data on Spark: loading, validation, seat allocation and reports."""

__version__ = "0.1.0"
