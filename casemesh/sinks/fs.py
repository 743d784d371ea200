"""File operations on the cluster's file system (HDFS, object stores or a
local disk), through the Hadoop FileSystem API the Spark session already has."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def list_names(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def list_dirs(self, folder: str) -> list[str]:
        p = self._path(folder)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def create_new(self, path: str, text: str) -> bool:
        """Write ``text`` to a new file; False when the file already exists.

        The file gets its name only once it is complete, so no reader sees a part of it."""
        p = self._path(path)
        if self._fs.exists(p):
            return False
        made = self._path(f"{path}.{uuid.uuid4().hex}.part")
        out = self._fs.create(made, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.NONE  # never overwrites
        try:
            hadoop.FileContext.getFileContext(p.toUri(), self._conf).rename(made, p, options)
        except Exception:
            self._fs.delete(made, False)
            if self._fs.exists(p):  # another commit won
                return False
            raise
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete_own(self, path: str) -> None:
        """Remove a folder this process created in the same run (a failed staging write)."""
        self._fs.delete(self._path(path), True)
