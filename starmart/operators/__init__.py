"""Skew-resistant DataFrame operators that are independent of the warehouse schema."""
