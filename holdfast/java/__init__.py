"""Spark task functions written in Java, for iterative algorithms that scan cached rows hundreds of times.

With Python workers, the rows would be serialized again on every pass. The sources in this package are compiled once
per application by Janino, which ships with Spark, so no build step or JDK is needed. Janino supports neither
lambdas nor generics. Cached records contain only plain arrays, so any class loader can read them.
"""

import tempfile
import threading
import zipfile
from functools import lru_cache
from importlib import resources

import numpy as np
from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession

_COMPILE_LOCK = threading.Lock()


def create_function(spark: SparkSession, name: str, *args) -> JavaObject:
    """Instantiate a Java class from this package. NumPy arrays are passed as int32 or float64 bytes."""
    return _new_instance(spark.sparkContext, name, args)


def apply_double_array_udf(
    spark: SparkSession, udf: JavaObject, *input_cols: Column
) -> Column:
    """Apply a Java UDF that returns an array of doubles to the input columns.

    The UDF is wrapped on the Java side because Py4J picks nondeterministically between two ``functions.udf`` overloads.
    """
    sql = spark._jvm.org.apache.spark.sql
    java_cols = spark.sparkContext._gateway.new_array(sql.Column, len(input_cols))
    for i, column in enumerate(input_cols):
        java_cols[i] = column._jc
    return_type = sql.types.DataTypes.createArrayType(
        sql.types.DataTypes.DoubleType, False
    )
    return Column(udf.returning(return_type).apply(java_cols))


def to_numpy(spark: SparkSession, values: JavaObject) -> np.ndarray:
    """Convert a Java double array to NumPy via a temp file, since large responses stall the Py4J socket for 40 ms."""
    with tempfile.TemporaryDirectory(dir=spark.sparkContext._temp_dir) as temp_dir:
        adder(spark.sparkContext).write(values, f"{temp_dir}/values")
        return np.fromfile(f"{temp_dir}/values", "<f8")


@lru_cache(maxsize=1)
def adder(context: SparkContext) -> JavaObject:
    """Return the Java function that sums arrays of doubles."""
    return _new_instance(context, "Blocks$Sum", ())


def _new_instance(context: SparkContext, name: str, args: tuple) -> JavaObject:
    with _COMPILE_LOCK:
        constructor = _get_constructor(context, name)
    java_args = context._gateway.new_array(
        JavaClass("java.lang.Object", context._gateway._gateway_client), len(args)
    )
    for i, value in enumerate(args):
        is_array = isinstance(value, np.ndarray)
        java_args[i] = (
            value.astype("<f8" if value.dtype.kind == "f" else "<i4").tobytes()
            if is_array
            else value
        )
    return constructor.newInstance(java_args)


@lru_cache(maxsize=64)
def _get_constructor(context: SparkContext, name: str) -> JavaObject:
    return (
        _compile_and_load_classes(context)
        .loadClass(f"holdfast.{name}")
        .getConstructors()[0]
    )


@lru_cache(maxsize=1)
def _compile_and_load_classes(context: SparkContext) -> JavaObject:
    """Compile the Java sources and distribute the classes as a JAR to all current and future executors."""
    jvm, imports, body_lines = context._jvm, set(), []
    for source in sorted(
        resources.files(__name__).iterdir(), key=lambda file: file.name
    ):
        if source.name.endswith(".java"):
            lines = source.read_text("utf-8").splitlines()
            imports.update(line for line in lines if line.startswith("import "))
            body_lines.extend(
                line for line in lines if not line.startswith(("package ", "import "))
            )
    compiler = jvm.org.codehaus.janino.SimpleCompiler()
    compiler.setParentClassLoader(context._jsc.getClass().getClassLoader())
    compiler.cook("\n".join(["package holdfast;", *sorted(imports), *body_lines]))
    # Spark cleans up its temp directory when the application exits.
    fd, jar_path = tempfile.mkstemp(".jar", "holdfast-", context._temp_dir)
    with open(fd, "wb") as file, zipfile.ZipFile(file, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytes(bytecode))
    context._jsc.addJar(f"file:{jar_path}")
    return compiler.getClassLoader()
