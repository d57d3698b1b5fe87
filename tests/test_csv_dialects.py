"""Test CSV import with custom delimiters, encodings and title lines. All files are synthetic."""

import csv
import io
import random

import pytest

from furrow.__main__ import main
from tests.comparison import rows


def test_cli_imports_custom_dialect(spark, tmp_path, store):
    text = 'Farm census\nData Item\tValue\n"PIÑON\tNUTS"\t1,000\ntoo short\n'
    (tmp_path / "bulk.txt").write_bytes(text.encode("latin-1"))
    dialect_args = [
        "--delimiter",
        "tab",
        "--encoding",
        "latin-1",
        "--title-records",
        "1",
    ]
    main(
        [
            "import_bulk_csv",
            "--input",
            f"{tmp_path}/bulk.txt",
            "--output",
            store.root,
            *dialect_args,
        ]
    )
    imported_df = store.load("bulk_imported").select(
        "record_no", "data_item", "value_text"
    )
    assert rows(imported_df) == [(2, "PIÑON\tNUTS", "1,000")]
    assert rows(store.load("bulk_quarantine")) == [(3, "too short", 1)]
    with pytest.raises(SystemExit):
        main(["census_clean", "--input", str(tmp_path), *dialect_args])
