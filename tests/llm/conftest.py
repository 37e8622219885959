"""Fixtures for the sample corpus with edge-case rows appended."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS * 2, 2**40))
    extra_rows = {
        "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
        "labels": [{"doc_id": 2**40}, {"doc_id": 2**40 + 1, "quality": 0, "toxic": 0}],
        "benchmark": [{"item_id": 1000}, {"item_id": 1001, "text": "..."}],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return a (doc_id, text) tuple for each document."""
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    ]
