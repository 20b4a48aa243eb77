"""File operations missing from the DataFrame reader and writer APIs, for any file system Spark supports."""

from __future__ import annotations

import os
import re
import shutil
import sys
from contextlib import closing
from itertools import accumulate

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COPY_BUFFER_BYTES = 2**23


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, file: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` from the start of a file, decompressing it if its extension matches a codec."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(file)
    codec = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf).getCodec(path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def _write_part_at_offset(target_path: str, part_path: str, offset: int) -> None:
    """Copy a part into the target file at ``offset``. Idempotent, so retried or late task attempts are safe."""
    # Synchronous writes stop an NFS client from writing back whole pages, which may overlap an adjacent part.
    with open(part_path, "rb") as source, open(
        os.open(target_path, os.O_WRONLY | os.O_DSYNC), "wb"
    ) as target:
        target.seek(offset)
        shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._spark = spark
        self._system = self._path_class(self.path()).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, child: str = "") -> str:
        return f"{self.root}/{child}"

    def exists(self, child: str) -> bool:
        return self._system.exists(self._path_class(self.path(child)))

    def is_folder(self, child: str) -> bool:
        return self._system.getFileStatus(
            self._path_class(self.path(child))
        ).isDirectory()

    def make(self, child: str) -> None:
        """Create a folder if it does not exist."""
        self._system.mkdirs(self._path_class(self.path(child)))

    def matching(self, child: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to the folder ``child``."""
        statuses = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path(child))}/{pattern}")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses or ()
        )

    def size(self, child: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(
            self._path_class(self.path(child))
        ).getLength()

    def fingerprint(self, child: str) -> str:
        """Return a string that changes when the file is rewritten or files are added to the folder."""
        status = self._system.getFileStatus(self._path_class(self.path(child)))
        return f"{self.size(child)}-{status.getModificationTime()}"

    def write(self, child: str, text: str) -> None:
        """Write a short string to a file, overwriting any existing content."""
        stream = self._system.create(self._path_class(self.path(child)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def put_in_place(self, staged_file: str, child: str) -> None:
        """Replace ``child`` with ``staged_file`` in a single rename, without copying data."""
        jvm = self._spark._jvm
        gateway = self._spark.sparkContext._gateway
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        source, target = (
            self._system.makeQualified(self._path_class(self.path(name)))
            for name in (staged_file, child)
        )
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            source.toUri(), self._system.getConf()
        )
        file_context.rename(source, target, options)

    def join(self, parts: list[str], child: str) -> None:
        """Concatenate newly written part files into a new file in the same folder. The parts may be consumed.

        On a mounted file system, a separate task copies each part to its offset. HDFS concatenates parts natively
        without moving data. File systems that support neither fall back to streaming the parts through the driver.
        """
        fs = self._without_checksums()
        target = self._path_class(self.path(child))
        sizes = {part: size for part in parts if (size := self.size(part))}
        sources = [self._path_class(self.path(part)) for part in sizes]
        is_streamed = not (
            self._is_local()
            or fs.hasPathCapability(target, "fs.capability.paths.concat")
        )
        with closing(fs.create(target, False)) as output_stream:
            for source in sources if is_streamed else []:
                with closing(fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)
        if is_streamed or not sources:
            return
        sc = self._spark.sparkContext
        if self._is_local():
            target_path, *part_paths = (
                fs.makeQualified(path).toUri().getPath() for path in (target, *sources)
            )
            copy_tasks = list(zip(part_paths, accumulate(sizes.values(), initial=0)))
            sc.parallelize(copy_tasks, len(copy_tasks)).foreach(
                lambda task: _write_part_at_offset(target_path, *task)
            )
        else:
            source_array = sc._gateway.new_array(self._path_class, len(sources))
            source_array[:] = sources
            fs.concat(target, source_array)

    def swap_in(self, merged_file: str, child: str) -> None:
        """Like :meth:`put_in_place`, for a file created by :meth:`join`. ``child`` is never temporarily missing."""
        if not self._is_local():
            self.put_in_place(merged_file, child)
        elif not self._without_checksums().rename(
            *(self._path_class(self.path(name)) for name in (merged_file, child))
        ):
            raise OSError(f"cannot replace {self.path(child)}")

    def _is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def _without_checksums(self):
        """Return the raw file system if local, as Hadoop's checksum sidecar cannot be swapped atomically with its file."""
        return self._system.getRawFileSystem() if self._is_local() else self._system

    def touch(self, child: str) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path_class(self.path(child)))

    def claim(self, child: str) -> FolderOwnership:
        """Reserve a path that does not exist yet. Only a claimed path can be deleted."""
        if self.exists(child):
            raise FileExistsError(self.path(child))
        return FolderOwnership(self._system, self._path_class(self.path(child)))


class FolderOwnership:
    """A handle for deleting a folder created by this process."""

    def __init__(self, fs, path):
        self._system = fs
        self._path = path

    def discard(self) -> None:
        self._system.delete(self._path, True)
