"""Folder operations on any file system that Spark can read: local, HDFS or an object store."""

import copy
import re
import uuid
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaGateway, get_java_class
from pyspark.sql import SparkSession

# Matches the names that Spark reads as data, excluding marker and checksum files.
_DATA_FILE_GLOB = "[^_.]*"


class FileInfo(NamedTuple):
    """File metadata, with ``name`` relative to a folder. A rewritten file differs in size or modification time."""

    name: str
    size: int
    modified: int

    @property
    def hidden(self) -> bool:
        """Whether Spark's readers ignore this file."""
        return any(part.startswith(("_", ".")) for part in self.name.split("/"))


@lru_cache(maxsize=1)
class _FileLister:
    """Lists files breadth-first inside the JVM to avoid the overhead of a Py4J call per entry."""

    def __init__(self, gateway: JavaGateway):
        java = gateway.jvm.java
        hadoop = gateway.jvm.org.apache.hadoop

        def make_getter(method_name: str, interface):
            method = get_java_class(hadoop.fs.FileStatus).getMethod(method_name, None)
            handle = java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
            return java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
                get_java_class(interface), handle
            )

        predicate = java.util.function.Predicate
        operator = java.util.function.UnaryOperator
        self._is_folder = make_getter("isDirectory", predicate)
        self._is_file = getattr(predicate, "not")(self._is_folder)
        self._fields = [
            make_getter(name, operator)
            for name in ("getPath", "getLen", "getModificationTime")
        ]
        self._list = java.util.ArrayList
        self._as_list = java.util.Arrays.asList
        self._new_array = gateway.new_array
        self._copy = java.lang.System.arraycopy
        self._object = java.lang.Object
        self._path = hadoop.fs.Path
        self._join = hadoop.util.StringUtils.join

    def files(self, file_system, root_path) -> list[FileInfo]:
        def list_entries(folders):
            return self._as_list(
                self._array_of(self._object, file_system.listStatus(folders))
            )

        files = self._list()
        entries = list_entries(root_path)
        if not entries:
            return []
        prefix = entries[0].getPath().getParent().toString().removesuffix("/") + "/"
        while entries:
            files.addAll(entries)
            folders = self._list(entries)
            folders.removeIf(self._is_file)
            entries = list_entries(
                self._array_of(
                    self._path, self._each(folders, self._fields[0]).toArray()
                )
            )
        files.removeIf(self._is_folder)
        columns = (
            self._join("\0", self._each(files, getter)).split("\0")
            for getter in self._fields
            if files
        )
        return [
            FileInfo(path.removeprefix(prefix), int(size), int(mtime))
            for path, size, mtime in zip(*columns)
        ]

    def _array_of(self, element_type, array):
        """Copy into a Java array of ``element_type``. Py4J requires an exact type match for array arguments."""
        typed_array = self._new_array(element_type, len(array))
        self._copy(array, 0, typed_array, 0, len(array))
        return typed_array

    def _each(self, entries, getter):
        values = self._list(entries)
        values.replaceAll(getter)
        return values


class Folder:
    """A folder that supports listing and adding files. Deletion is intentionally not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def child(self, name: str) -> "Folder":
        child = copy.copy(self)
        child._location, child.path = self._entry(name), f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._entry(pattern)) or []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def files(self) -> list[FileInfo]:
        """List all files recursively, including hidden ones, sorted by name."""
        return sorted(
            _FileLister(self.spark.sparkContext._gateway).files(
                self._files, self._location
            )
        )

    def patterns(self, files: Iterable[FileInfo]) -> list[str]:
        """Return glob-escaped paths for the files, since Spark's readers treat every path as a glob pattern."""
        return [
            re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{self.path}/{file.name}")
            for file in files
        ]

    def move_data_to(
        self, target: "Folder", names: Iterable[str] | None = None
    ) -> None:
        """Move all data files and subfolders, or only the named ones, to ``target`` without overwriting."""
        existing_names = set(target.names())
        for name in self.names(_DATA_FILE_GLOB) if names is None else names:
            if name not in existing_names:
                self._move(name, target, name)
            elif self._files.isDirectory(self._entry(name)):
                self.child(name).move_data_to(target.child(name))

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_note(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_note(temp_name, text)
        self.rename_note(temp_name, name)

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename_note(self, name: str, new_name: str) -> None:
        self._move(name, self, new_name)

    def _move(self, name: str, target: "Folder", new_name: str) -> None:
        if not self._files.rename(self._entry(name), target._entry(new_name)):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{new_name}"
            )

    def _entry(self, name: str):
        return self._as_path(self._location, f"./{name}")


class TempFolder(Folder):
    """A uniquely named temporary folder. It is created by the current run, so it is safe to delete."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def discard(self) -> None:
        self._files.delete(self._location, True)

    def discard_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
