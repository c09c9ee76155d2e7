from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from orderloom.llm.tokenizer import default_tokenizer_path
from orderloom.session import changed_settings


@pytest.fixture(scope="session")
def sample_documents(sample_shop: str) -> list[dict]:
    return pq.read_table(f"{sample_shop}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture
def as_if_large(spark, nothing_is_small) -> Iterator[None]:
    """Simulate large inputs with no automatic broadcast joins and many Arrow batches per task."""
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield
