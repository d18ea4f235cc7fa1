import pyarrow.parquet as pq
import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def given_rows(data_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_documents(spark):
    return samples.with_clashing_columns(
        samples.create_documents_df(spark, samples.edge_case_rows())
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return samples.create_documents_df(spark, [])
