"""Data directory fixtures with edge-case, typical and empty document tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_table,
    make_edge_case_rows,
)


def write_folder(directory: Path, rows: list[tuple]) -> str:
    table = make_documents_table(rows)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(f"mine:{name}", len(table)))
    (directory / "documents.parquet").mkdir()
    for index, part in enumerate([table[:-3], table[-3:]]):
        pq.write_table(part, directory / "documents.parquet" / f"{index}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(params=["odd_dir", "empty_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
