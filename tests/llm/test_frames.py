"""Test the helpers shared by the corpus operators."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.compare import rows
from watchloom.llm.fm_index import FmIndex
from watchloom.llm.frames import (
    BroadcastModel,
    bounded_sample,
    iter_chunks,
    run_checkpointed,
)
from watchloom.storage.scratch import materialize


def test_broadcast_model_works_without_package_installed(spark):
    pickled_model = BroadcastModel(spark, FmIndex(np.array([2, 1, 0])))._pickled.value
    script = "import numpy, pickle, sys; print(pickle.load(sys.stdin.buffer).locate(numpy.arange(3)))"
    isolated_process = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_model,
        capture_output=True,
        check=True,
    )
    assert isolated_process.stdout.strip() == b"[2 1 0]"


def test_iter_chunks_limits_size_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c", "longer", ""]})
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks([batch], 4)]
    assert chunks == [["aa", None, "bb"], ["c"], ["longer"], [""]]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_rows, multi_partition_rows = (
        rows(bounded_sample(spark.range(0, 5000, 1, n_partitions), ["id"], 70))
        for n_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert len(single_partition_rows) == 70


def test_run_checkpointed_keeps_result_and_deletes_intermediate_files(spark):
    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0]

    intermediate_dfs = []
    assert run_checkpointed(spark, compute).count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )
