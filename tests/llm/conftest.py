import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def docs_of(spark, tmp_path_factory):
    """Makes a stored documents table from (doc_id, text) pairs."""

    def make(rows, **more):
        columns = {"doc_id": pa.array([r[0] for r in rows], pa.int64()), "text": pa.array([r[1] for r in rows], pa.string())}
        columns |= {name: pa.array([value] * len(rows), pa.string()) for name, value in more.items()}
        path = tmp_path_factory.mktemp("docs") / "documents.parquet"
        pq.write_table(pa.table(columns), path)
        return spark.read.parquet(str(path))

    return make
