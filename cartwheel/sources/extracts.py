"""Reading raw extracts with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.catalog import RAW_SCHEMAS_DDL, RAW_TABLES, raw_schema


class SchemaMismatch(ValueError):
    """Raised when an extract's stored columns differ from its declaration."""


def extract_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when the stored file's columns differ in count, name or type.

    Only file footers are read; no data is scanned.
    """
    declared = raw_schema(name)
    stored = spark.read.parquet(path).schema
    if len(stored.fields) != len(declared.fields):
        raise SchemaMismatch(
            f"{name}: {len(stored.fields)} stored columns, {len(declared.fields)} declared"
        )
    for got, want in zip(stored.fields, declared.fields):
        if got.name != want.name or got.dataType != want.dataType:
            raise SchemaMismatch(
                f"{name}: column {got.name} {got.dataType.simpleString()} where "
                f"{want.name} {want.dataType.simpleString()} is declared"
            )


def read_extract(spark: SparkSession, source_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` under its declared schema."""
    path = extract_path(source_dir, name)
    if validate:
        check_stored_schema(spark, path, name)
    return spark.read.schema(RAW_SCHEMAS_DDL[name]).parquet(path)


class Extracts:
    """Lazy access to the twelve raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS_DDL:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.source_dir, name)
        return self._cache[name]

    def names(self) -> tuple[str, ...]:
        return RAW_TABLES

    def items(self):
        return [(name, self[name]) for name in RAW_TABLES]


def conform_schema(df: DataFrame, name: str, by_position: bool = True) -> DataFrame:
    """Rename and cast ``df`` to the declared schema of raw table ``name``.

    By position, the i-th column takes the i-th declared name, as a loader
    that inserts without a column list would; otherwise columns are matched
    by name. A wrong column count fails; casts run under ANSI rules, so an
    overflowing or malformed value fails the job instead of becoming null.
    """
    declared = raw_schema(name)
    if len(df.columns) != len(declared.fields):
        raise SchemaMismatch(f"{name}: {len(df.columns)} columns, {len(declared.fields)} declared")
    source = df.toDF(*[f.name for f in declared.fields]) if by_position else df.select(*[f.name for f in declared.fields])
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
