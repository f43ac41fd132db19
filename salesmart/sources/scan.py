"""Reading raw sources with their declared names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DateType, DecimalType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType, TimestampNTZType,
                               TimestampType)

from salesmart.sources.schemas import LOADED_SOURCES, SOURCE_SCHEMAS


class SourceSchemaError(ValueError):
    """A source lacks a declared column or holds it in an incompatible type."""


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _family(dtype: DataType) -> str:
    if isinstance(dtype, _INTEGRAL):
        return "integral"
    if isinstance(dtype, (DecimalType, DoubleType, FloatType)):
        return "numeric"
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return "temporal"
    if isinstance(dtype, StringType):
        return "string"
    return dtype.typeName()


def _compatible(found: DataType, declared: DataType) -> bool:
    """Whether a stored type can be read as the declared one without losing meaning."""
    want = _family(declared)
    have = _family(found)
    if want == "numeric":
        return have in ("numeric", "integral")
    return have == want


def source_path(location: str, table: str) -> str:
    """Where a table lives inside a source location."""
    return f"{location.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order and type; keep extra columns after.

    Columns already stored in the declared type are passed through untouched so
    Parquet filter pushdown keeps working on them.
    """
    declared = SOURCE_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name}: missing")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"{field.name}: {found[field.name].simpleString()} "
                            f"is not {field.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"source {table}: " + "; ".join(problems))
    cols = []
    for field in declared.fields:
        col = F.col(field.name)
        if found[field.name] != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    names = set(declared.fieldNames())
    cols += [F.col(name) for name in df.columns if name not in names]
    return df.select(*cols)


def source_scan(spark: SparkSession, location: str, table: str = "order_lines") -> DataFrame:
    """Read one raw source from ``location`` with its declared columns and types.

    Every stored row is returned: repeats, NULLs and untrimmed text are kept.
    Columns the files hold beyond the declared ones (such as ``loaded_at``)
    follow the declared columns.
    """
    return conform(spark.read.parquet(source_path(location, table)), table)


def files_version(spark: SparkSession, locations: dict[str, str]) -> str:
    """Digest of the name, size and modification time of every file behind some tables.

    ``locations`` maps table names to folders.  Files are listed, not read, one row for each, and only one
    number reaches the driver.  A file replaced in place changes the digest.
    """
    paths = [source_path(folder, table) for table, folder in sorted(locations.items())]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    total = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")))
    return str(total.first()[0])


class Sources:
    """The eight raw sources, each conformed to its declared schema.

    A source is opened on first use, so a job reads the footers and lists the
    files of only the tables its plan needs.  ``frames`` supplies ready
    DataFrames instead (for tests, or inputs prepared by another job).
    """

    def __init__(self, spark: SparkSession | None = None, static_location: str | None = None,
                 loaded_location: str | None = None, frames: dict[str, DataFrame] | None = None):
        self._spark = spark
        self._static = static_location
        self._loaded = loaded_location or static_location
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise KeyError(f"unknown source {name!r}")
        if name not in self._frames:
            if self._spark is None:
                raise KeyError(f"source {name!r} was not supplied")
            location = self._loaded if name in LOADED_SOURCES else self._static
            self._frames[name] = source_scan(self._spark, location, name)
        return self._frames[name]

    def version(self, *tables: str) -> str | None:
        """Digest of the files behind ``tables`` (all by default); None for supplied frames."""
        names = tables or tuple(SOURCE_SCHEMAS)
        if self._spark is None or self._static is None:
            return None
        return files_version(self._spark, {t: self._loaded if t in LOADED_SOURCES else self._static
                                           for t in names})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self.table(name)
        except KeyError as err:
            raise AttributeError(name) from err


def read_sources(spark: SparkSession, static_location: str,
                 loaded_location: str | None = None) -> Sources:
    """The eight sources: the static group in ``static_location`` and the loaded
    order group in ``loaded_location`` (the same folder when omitted)."""
    return Sources(spark, static_location, loaded_location)
