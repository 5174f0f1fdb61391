"""Run NumPy code on batches of text in Spark's Python workers."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wattline.functions.columns import ColumnOrName
from wattline.session import new_run_folder
from wattline.sources.folders import Folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialized_contexts = weakref.WeakSet()
_init_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the workers once per SparkContext and limit the Arrow batch size.

    Vectorized code needs many times a batch's size in memory, so Spark's default of 64 MB is
    lowered unless the session sets its own limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "4m")
    context = spark.sparkContext
    with _init_lock:
        if context not in _initialized_contexts:
            folder = Folder(spark, new_run_folder(spark))
            folder.publish_bytes("wattline-modules.zip", _zip_library())
            context.addPyFile(f"{folder.path}/wattline-modules.zip")
            _initialized_contexts.add(context)


def utf8(text: ColumnOrName) -> Column:
    """Encode text as valid UTF-8. Nulls become empty and invalid sequences become U+FFFD."""
    return make_valid_utf8(coalesce(text, lit(""))).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    convert: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnOrName = "text",
) -> Column:
    """Apply ``convert`` as an Arrow UDF to the ``utf8`` bytes of a text column."""
    prepare_workers(spark)
    return arrow_udf(convert, return_type)(utf8(text))


def in_slices(
    convert: Callable[[pa.Array], pa.Array], slice_bytes: int = 1 << 20
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``convert`` to process about ``slice_bytes`` at a time, without splitting any text.

    Use this for code whose arrays are dozens of times larger than its input. Unused memory is
    released after each batch, because workers are reused and would retain it through later jobs.
    """

    def convert_in_slices(texts: pa.Array) -> pa.Array:
        slice_ids = flatten_binary_array(texts)[1][:-1] // slice_bytes
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
        converted = pa.concat_arrays(
            [convert(texts[start:end]) for start, end in pairwise(bounds)]
        )
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return converted

    return convert_in_slices


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and its zero-based value offsets, including the end offset."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``flatten_binary_array``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(resources.files("wattline"), "wattline"):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
