import pytest

from tallymill.llm.queries import RANKS_FILE, TOKENIZER_FILE
from tallymill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return resolve_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ranks_file() -> str:
    return resolve_vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return dict(docs.collect())


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
