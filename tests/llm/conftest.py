import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.queries import read_table
from starmart.session import create_local_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    docs = with_conflicting_columns(
        create_local_df(spark, make_edge_case_documents(), DOCUMENT_SCHEMA)
    )
    docs.coalesce(2).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_documents(spark: SparkSession, odd_corpus_dir: str) -> DataFrame:
    return read_table(spark, odd_corpus_dir, "documents")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Map each distinct non-null document ID in the edge-case corpus to its text."""
    return {
        doc_id: text
        for doc_id, text, *_ in make_edge_case_documents()
        if doc_id is not None
    }


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "pages": "page_id bigint, url string, html string",
        "embeddings": "vec_id bigint, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        create_local_df(spark, [], schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)
