import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spanlake.llm.queries import TOKENIZER_FILE, get_reference_sql
from spanlake.llm.tokenizing import tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample document texts, keyed by document ID."""
    table = pq.read_table(f"{sample.folder}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.fixture(scope="session")
def sql_rows(sample):
    """Yield a function that runs a query's reference SQL on the sample tables in DuckDB and returns the rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample.folder}/{name}.parquet'"
            )
        yield lambda query_name: connection.sql(
            get_reference_sql(query_name)
        ).fetchall()
