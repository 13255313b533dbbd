"""Append streams across a stop and restart: every landed document appears exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statweave.plans import sdmx, workbooks
from statweave.streaming.ingest import sdmx_stream_ingest, workbook_stream_ingest
from statweave.tables import read_table
from tests.conftest import rows_as_set

CASES = {
    "workbooks": ("workbook_files", "file_id", workbook_stream_ingest,
                  lambda spark, root: workbooks.regional_matrix_series(spark, root)),
    "sdmx": ("sdmx_messages", "message_id", sdmx_stream_ingest,
             lambda spark, root: sdmx.monthly_observations(sdmx.messages(spark, root))),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_resumes_without_loss_or_repeats(spark, data_dir, tmp_path, case):
    table, key, ingest, batch_job = CASES[case]
    src = os.path.join(data_dir, "odd")
    rows = read_table(spark, src, table)
    # One file per document, landed in descending id order (arrival order is not fetch order).
    ids = [r[0] for r in rows.select(key).orderBy(F.col(key).desc()).collect()]
    single = tmp_path / "single"
    files = []
    for i, doc in enumerate(ids):
        rows.where(F.col(key) == doc).coalesce(1).write.parquet(str(single / str(i)))
        files += [single / str(i) / f for f in os.listdir(single / str(i)) if f.endswith(".parquet")]
    root = tmp_path / "landed"
    os.makedirs(root / f"{table}.parquet")
    read_table(spark, src, "source_catalog").write.parquet(str(root / "source_catalog.parquet"))
    state = str(tmp_path / "state")
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.link(f, root / f"{table}.parquet" / f"{i:03d}.parquet")
    first = ingest(spark, str(root), state=state, max_files=1).count()
    for i, f in enumerate(files[half:], start=half):
        os.link(f, root / f"{table}.parquet" / f"{i:03d}.parquet")
    final = ingest(spark, str(root), state=state, max_files=1)
    want = rows_as_set(batch_job(spark, src).select(*final.columns))
    assert first <= len(want)
    assert rows_as_set(final) == want
