"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the document schema. Each stage inherits its operator's handling of
nulls, duplicate rows and empty tables, and passes any extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.language_id import drop_unidentified, fit_language_model
from starmart.llm.mixing import apply_mix, plan_mix
from starmart.llm.near_dedup import SearchConfig, drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE, read_table
from starmart.llm.tokenizing import read_tokenizer
from starmart.scratch import keeps_only_result, materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no language."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_of_similars(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, at 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs, SearchConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep the original id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, max_copies=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and position in a 1,024-token sequence."""
    chunks_df = pack_documents(docs, read_tokenizer(TOKENIZER_FILE), window=1024)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_of_equals),
    ("near_dedup", keep_one_of_similars),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet."""
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
