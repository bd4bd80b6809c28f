"""Releases unused driver JVM memory during long-running jobs."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_memory(spark: SparkSession) -> None:
    """Run garbage collection on the driver JVM and return unused memory to the operating system.

    GC alone leaves the heap at over three times the live data size. It also does not release native memory freed by
    the JIT compiler, which the C allocator retains. JVMs without the HotSpot diagnostic commands only run GC.
    """
    with ExitStack() as stack:
        with suppress(Py4JJavaError):
            stack.enter_context(_minimize_free_heap(spark))
        spark._jvm.System.gc()
    with suppress(Py4JJavaError):
        _manage(spark, "DiagnosticCommand", "systemTrimNativeHeap")


@contextmanager
def _minimize_free_heap(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower ``MaxHeapFreeRatio`` to ``MinHeapFreeRatio`` so that GC shrinks the heap as far as allowed."""
    names = ("MinHeapFreeRatio", "MaxHeapFreeRatio")
    min_ratio, max_ratio = (
        _manage(spark, "HotSpotDiagnostic", "getVMOption", name).get("value")
        for name in names
    )
    _manage(spark, "HotSpotDiagnostic", "setVMOption", "MaxHeapFreeRatio", min_ratio)
    try:
        yield
    finally:
        _manage(
            spark, "HotSpotDiagnostic", "setVMOption", "MaxHeapFreeRatio", max_ratio
        )


def _manage(
    spark: SparkSession, bean: str, operation: str, *texts: str
) -> JavaObject | str | None:
    """Invoke an MBean operation in the driver JVM, passing ``texts`` as its string arguments."""
    jvm = spark._jvm

    def to_array(element_type: JavaClass, items: Sequence[object]) -> JavaObject:
        java_array = spark.sparkContext._gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            java_array[index] = item
        return java_array

    name = jvm.javax.management.ObjectName(f"com.sun.management:type={bean}")
    args = (
        name,
        operation,
        to_array(jvm.Object, texts),
        to_array(jvm.String, ["java.lang.String"] * len(texts)),
    )
    # Py4J cannot resolve methods on a class that its module does not export, so reflect on the public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    return invoke.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
        to_array(jvm.Object, args),
    )
