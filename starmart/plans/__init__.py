"""Jobs that write data: extracts, loads, the warehouse refresh, and the end-to-end pipeline.

Every job is idempotent: rerunning it after an interruption produces the same result.
"""
