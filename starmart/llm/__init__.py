"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame and input column names, reads only those columns, and returns
results keyed by the same id column. Other columns therefore cannot cause name collisions.

Row-wise operators return a result for every row, regardless of its id. Operators that compare
rows need each id to identify one document: they exclude rows with a null id and treat rows with
the same id as a single document. Ids are integers.

Random values are hashes of a seed and an id, so reruns and task retries are deterministic.
Intermediate tables go to ``spark.checkpoint.dir`` and are deleted once the result is materialized.
"""
