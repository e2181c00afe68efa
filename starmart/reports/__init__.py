"""Reports over a ``Star``.

Where the metrics allow, facts are pre-aggregated to one row per join key before being joined to
a dimension. This avoids skew from hot keys and prevents join fan-out between sources.
"""
