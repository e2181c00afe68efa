"""Student segmentation, pass prediction and finance anomaly detection.

Iterative models train on weighted aggregates of the records, so the number of fact table
scans does not grow with the number of iterations. Every record is scored.
"""
