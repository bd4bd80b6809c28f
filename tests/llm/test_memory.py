"""Test that, on a cluster, the driver JVM releases unused memory after each step."""

import mmap
from pathlib import Path

import pytest

from platewatch.llm import memory
from platewatch.llm.workspace import Workspace


@pytest.fixture
def step(spark, monkeypatch):
    """Yield a function that materializes a small DataFrame using the cluster code path."""
    monkeypatch.setattr(
        "platewatch.llm.workspace.is_single_process", lambda spark: False
    )
    with Workspace(spark, "test") as workspace:
        yield lambda: workspace.keep(spark.range(3, numPartitions=1))


def resident_bytes(spark):
    pid = spark._jvm.java.io.File("/proc/self").getCanonicalFile().getName()
    return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_step_releases_freed_off_heap_memory(spark, step):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 120_000
    allocate = platform.allocateMemory
    fill = platform.setMemory
    free = platform.freeMemory
    step()
    blocks = [allocate(block_size) for _ in range(3_000)]
    for block in blocks:
        fill(block, 1, block_size)
    # Keep a block allocated above every freed range so libc does not return the memory to the OS on its own.
    in_use = blocks[29::30]
    for block in set(blocks) - set(in_use):
        free(block)

    rss_before = resident_bytes(spark)
    step()
    released_bytes = rss_before - resident_bytes(spark)
    for block in in_use:
        free(block)
    assert released_bytes > len(blocks) * block_size / 2


def test_step_shrinks_heap_more_than_plain_gc_and_restores_jvm_options(spark, step):
    def get_max_heap_free_ratio():
        return memory._manage(
            spark, "HotSpotDiagnostic", "getVMOption", "MaxHeapFreeRatio"
        ).get("value")

    runtime = spark._jvm.Runtime.getRuntime()
    original_ratio = get_max_heap_free_ratio()
    step()
    spark._jvm.java.util.ArrayList(runtime.totalMemory() // 8).trimToSize()
    spark._jvm.System.gc()
    heap_after_gc = runtime.totalMemory()
    step()
    assert (
        runtime.totalMemory() < 0.9 * heap_after_gc
        and get_max_heap_free_ratio() == original_ratio
    )


def test_gc_still_runs_when_jvm_lacks_diagnostic_commands(spark, step, monkeypatch):
    original_manage = memory._manage
    monkeypatch.setattr(
        memory,
        "_manage",
        lambda spark, bean, *args: original_manage(spark, bean, "unknownCommand"),
    )
    weak_ref = spark._jvm.java.lang.ref.WeakReference("held by nothing else")
    assert step().count() == 3 and weak_ref.get() is None
