import pyarrow.parquet as pq
import pytest

from citymart.llm.corpus import tokenizer_path


@pytest.fixture(scope="session")
def given(archives) -> str:
    return archives["sf0.01"]


@pytest.fixture(scope="session")
def documents(given) -> dict[int, str]:
    table = pq.read_table(f"{given}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return tokenizer_path("piece_bpe_32k.model")
