"""Helpers for deduplicating, joining and filtering documents by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedupe import first_per_key
from starmart.session import fits_broadcast

# Lets Spark apply a runtime Bloom filter on a small set of ids before shuffling a table of any
# size. Spark still checks the creation side's size and caps the filter size. The creation side
# must have a predicate, so a materialized DataFrame has to repeat the filter that made it small.
RUNTIME_BLOOM_FILTER_CONF = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0
}


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with null ids and keep one row per id, chosen by content hash.

    The id column is checked first, so content is not shuffled when there are no duplicates.
    """
    with_ids = df.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        with_ids.groupBy(F.col(id_col).alias("id")).count().filter(F.col("count") > 1)
    )
    if not duplicate_ids.count():
        return with_ids
    ranked = with_ids.select(
        F.col(id_col).alias("id"),
        F.xxhash64(content_col).alias("rank"),
        F.struct("*").alias("row"),
    )
    return first_per_key(ranked, "id", ["rank"]).select("row.*")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on these narrow rows to avoid sorting the text on the other side.

    The rows grow with the corpus, so they are never broadcast and the plan is the same at any size.
    """
    return df.hint("shuffle_hash")


def prepare_id_filter(ids: DataFrame) -> DataFrame:
    """Prepare ``ids`` for a join that avoids shuffling unmatched rows on the other side.

    Spark broadcasts the ids if they fit within the broadcast threshold. Otherwise the join
    relies on ``RUNTIME_BLOOM_FILTER_CONF``.
    """
    return ids if fits_broadcast(ids) else hint_shuffle_hash(ids)


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, content_col: str
) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``decisions`` is false, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, content_col)
    dropped_ids = hint_shuffle_hash(decisions.filter(~F.col("kept")).select(id_col))
    return docs.join(dropped_ids, docs[id_col] == dropped_ids[id_col], "left_anti")
