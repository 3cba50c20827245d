"""Table scans, typed loads and the layered table store.

A :class:`Warehouse` keeps every table of every layer (``raw``, ``bronze``,
``silver``, ...) as Parquet below one root folder. Each write of a table goes to
a new version folder; the greatest version that Spark committed (it holds the
``_SUCCESS`` marker) is the table. Readers therefore never see a half-written
table, a table can be rebuilt from itself (read version n, write version n+1),
and a job that dies mid-write leaves the previous version in place, so a rerun
starts from the same state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_PREFIX = "v"

# Tables are rewritten with every merge; this takes about a third less space than Spark's default.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``folder/name.parquet``.

    With ``columns`` only those are read; Catalyst prunes the scan to them.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if columns is not None:
        df = df.select(*columns)
    return df


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, in the schema's order.

    Columns the schema lacks are dropped; schema columns missing from ``df`` are
    NULL. Names are matched ignoring case.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


class Warehouse:
    """Versioned Parquet tables grouped into layers below ``root``.

    Each table has one writer at a time (an upsert reads the current version and
    commits the next one); readers may run alongside it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        # Last version number this store wrote per table: the next write then
        # needs one existence check instead of a listing of all versions.
        self._last: dict[tuple[str, str], int] = {}
        # Versions this store wrote and has not removed, oldest first.
        self._written: dict[tuple[str, str], list[str]] = {}

    # -- paths -----------------------------------------------------------------
    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table.lower()}"

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _version_numbers(self, layer: str, table: str) -> list[int]:
        """All version folders, committed or not, from one listing."""
        base = self.table_path(layer, table)
        fs = self._fs(base)
        jpath = self._Path(base)
        if not fs.exists(jpath):
            return []
        numbers = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_VERSION_PREFIX) and name[1:].isdigit():
                numbers.append(int(name[1:]))
        return sorted(numbers)

    def _version_path(self, layer: str, table: str, number: int) -> str:
        return f"{self.table_path(layer, table)}/{_VERSION_PREFIX}{number:06d}"

    def current_path(self, layer: str, table: str) -> str | None:
        """The newest committed version; older folders are checked only when a
        newer one was never committed."""
        for number in reversed(self._version_numbers(layer, table)):
            path = self._version_path(layer, table, number)
            if self._fs(path).exists(self._Path(f"{path}/_SUCCESS")):
                return path
        return None

    def has_version(self, path: str) -> bool:
        """Whether the table version written to ``path`` is still there."""
        return self._fs(path).exists(self._Path(f"{path}/_SUCCESS"))

    # -- catalog ---------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return self.current_path(layer, table) is not None

    def tables(self, layer: str) -> list[str]:
        base = f"{self.root}/{layer}"
        fs = self._fs(base)
        jpath = self._Path(base)
        if not fs.exists(jpath):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
        return sorted(n for n in names if self.exists(layer, n))

    def read(self, layer: str, table: str, columns: Sequence[str] | None = None,
             schema: T.StructType | str | None = None) -> DataFrame:
        """The current version of ``layer.table`` (operator ``layer_scan``).

        With a known ``schema`` the read skips inferring it from the files."""
        path = self.current_path(layer, table)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{table} does not exist")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(path)
        if columns is not None:
            df = df.select(*columns)
        return df

    def read_part(self, path: str, part: str, schema: T.StructType) -> DataFrame:
        """The rows in one partition folder of the table version at ``path``; none if it has no such folder."""
        folder = f"{path}/{part}"
        if not self._fs(folder).exists(self._Path(folder)):
            # With the limit Spark knows that there are no rows, and can still broadcast what they are joined with.
            return empty_like(self.spark, schema).limit(0)
        return self.spark.read.schema(schema).parquet(folder)

    def write(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite",
              partition_by: Iterable[str] = ()) -> str | None:
        """Write ``df`` as ``layer.table``.

        ``overwrite`` commits a new version; ``append`` adds the rows to the
        current version (or creates the table); ``ignore`` writes only when the
        table does not exist yet and returns None otherwise; ``error`` raises if
        it exists. Returns the path written.
        """
        current = self.current_path(layer, table) if mode != "overwrite" else None
        if mode == "ignore" and current is not None:
            return None
        if mode == "error" and current is not None:
            raise FileExistsError(f"table {layer}.{table} already exists")
        writer_mode = "append" if (mode == "append" and current is not None) else "errorifexists"
        if writer_mode == "append":
            path = current
        else:
            path = self._next_version_path(layer, table)
        writer = df.write.mode(writer_mode).option("compression", COMPRESSION)
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        if path != current:
            self._written.setdefault((layer, table.lower()), []).append(path)
        return path

    def remove_old_versions(self, layer: str, table: str | None = None, keep: int = 2) -> None:
        """Remove the versions of ``layer.table``, or of all tables of the layer, that this
        store wrote itself, but for the last ``keep``. Frames that still read one of them
        fail afterwards."""
        for (of, name), written in self._written.items():
            while of == layer and (table is None or table.lower() == name) and len(written) > keep:
                path = written.pop(0)
                self._fs(path).delete(self._Path(path), True)

    def _next_version_path(self, layer: str, table: str) -> str:
        """A version folder past every existing one, committed or left by a failed write."""
        key = (layer, table.lower())
        hint = self._last.get(key)
        if hint is not None:
            path = self._version_path(layer, table, hint + 1)
            if not self._fs(path).exists(self._Path(path)):
                self._last[key] = hint + 1
                return path
        numbers = self._version_numbers(layer, table)
        number = (numbers[-1] + 1) if numbers else 1
        self._last[key] = number
        return self._version_path(layer, table, number)


def typed_load(warehouse: Warehouse, df: DataFrame, layer: str, table: str,
               schema: T.StructType, mode: str = "overwrite") -> DataFrame:
    """Cast ``df`` to the declared ``schema`` by column name and replace or append
    to ``layer.table``; returns the table as read back."""
    warehouse.write(cast_to_schema(df, schema), layer, table, mode=mode)
    return warehouse.read(layer, table)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
