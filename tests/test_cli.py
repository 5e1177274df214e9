"""The command-line runner writes a named query's result."""

from __future__ import annotations

import os
import uuid

from rillet.__main__ import main
from rillet.sources import files
from rillet.workspace import run_dir


def test_runner_writes_csv_and_parquet(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    base = f"{run_dir(spark, 'tests_cli')}/{uuid.uuid4().hex}"
    main(["batch.top_words", tables_dir, f"{base}/csv", "--format", "csv"])
    main(["batch.codebook_conflicts", tables_dir, f"{base}/parquet"])
    top = files.read_csv(spark, "rank BIGINT, word STRING, count BIGINT", f"{base}/csv").collect()
    assert sorted(r["rank"] for r in top) == list(range(1, 11))
    assert spark.read.parquet(f"{base}/parquet").columns == ["key", "n_lines", "n_values"]
