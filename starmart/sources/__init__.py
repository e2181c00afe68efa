"""Readers and writers for staged files, document exports, SQL databases and stored tables."""
