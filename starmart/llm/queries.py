"""Table-level corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.embedding_dedup import embedding_duplicates
from starmart.llm.exact_dedup import exact_duplicates, without_white_space
from starmart.llm.html_extraction import extract_articles
from starmart.llm.language_id import fit_language_model, identify_languages
from starmart.llm.license_scan import scan_licenses
from starmart.llm.mixing import round_robin_weights, plan_mix
from starmart.llm.near_dedup import SearchConfig, near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.sharding import assign_shards
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.tokenizing import read_tokenizer
from starmart.llm.vector_cells import IndexConfig
from starmart.sources.files import join_path

SOURCE_WEIGHTS = round_robin_weights(1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling 1, 2, 3."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, max_copies=3
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and SHA-256 digest, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")
    return exact_duplicates(
        docs.select("doc_id", "text", digest), carry=["text_sha256"]
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and group within its label, at a cosine threshold of 0.93."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_duplicates(vectors, IndexConfig(threshold=0.93), within="label")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a word-bigram Jaccard threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, SearchConfig(shingle_words=2, threshold=0.8))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    shards = assign_shards(
        docs.select("doc_id", "text", checksum), 16, carry=["text_crc32"]
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), window=1024, payload=F.crc32
    )
    return pieces.withColumnRenamed("ids", "ids_crc32")
