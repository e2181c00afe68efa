"""A star-schema warehouse, reports and analyses for academic, staff and finance records."""

__version__ = "0.1.0"
