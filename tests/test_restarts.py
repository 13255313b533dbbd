"""Restart safety of kept tables and stream outputs: interrupted or replayed writes count once."""

from __future__ import annotations

import os
from statweave.streaming.ingest import _attempt_dir, _read_output


def test_replayed_stream_batch_counts_once(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string")
    rows.write.parquet(_attempt_dir(out, 0))
    rows.write.parquet(_attempt_dir(out, 0))  # the same batch written again after a failure
    rows.where("id = 2").write.parquet(_attempt_dir(out, 1))
    got = sorted(tuple(r) for r in _read_output(spark, out, "id bigint, v string").collect())
    assert got == [(1, "x"), (2, "y"), (2, "y")]
    assert len(os.listdir(os.path.join(out, "batch=0"))) == 2  # nothing was deleted
