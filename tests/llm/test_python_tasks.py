"""Tests that text UDFs keep results aligned with input rows and run without the package installed on executors."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from skytally.llm.licenses import LicenseScanner
from skytally.llm.python_tasks import make_batched_text_udf
from tests.llm.corpus import make_documents_df


def test_processes_large_batch_in_slices(spark):
    def get_lengths_and_slice_size(texts):
        lengths = list(map(len, texts))
        return [(length, sum(lengths)) for length in lengths]

    texts = [None, *("x" * (1_000_000 + i) for i in range(20)), ""]
    stats_col = make_batched_text_udf(
        lambda: get_lengths_and_slice_size, "struct<length: int, slice_size: int>"
    )("text")
    rows = (
        make_documents_df(spark, texts)
        .coalesce(1)
        .select("doc_id", stats_col)
        .collect()
    )
    assert {doc_id: stats.length for doc_id, stats in rows} == {
        i: len(text or "") for i, text in enumerate(texts)
    }
    assert max(stats.slice_size for _, stats in rows) < 8_000_000


def test_completed_task_releases_freed_memory_to_os(spark):
    def get_anon_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s*(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    def fragment_heap(texts):
        blocks = [b"x" * (50_000 + i) for i in range(4000)]
        retained_blocks.extend(blocks[::-100])
        return [get_anon_rss_mb() for _ in texts]

    retained_blocks = []
    (peak_rss_mb,) = make_batched_text_udf(lambda: fragment_heap, "int").func(
        iter([pa.array(["a"])])
    )
    assert get_anon_rss_mb() < peak_rss_mb[0].as_py() - 100


def test_pickled_task_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['skytally'] = None; print(pickle.load(sys.stdin.buffer)().scan('a b')[0])"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(LicenseScanner),
        capture_output=True,
    )
    assert result.stdout.strip() == b"2", result.stderr
