"""Loads of the two lookup files: aircraft registry and aircraft types.

Both arrive as line tables (see :mod:`skytrail.sources.csvlines`). The
registry load is tolerant: short records are padded with NULL and one empty
spare field is ignored; a value in a 28th field, or more fields, fails the
load. The type load is strict: every record has exactly 8 fields. A failed
load writes nothing, because the records are checked before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrail.schemas import REGISTRY_COLUMNS, TYPE_COLUMNS
from skytrail.sources.csvlines import assemble_records, check_records, parse_records


def registry_records(lines: DataFrame) -> DataFrame:
    """Registry records from the registry file's lines; raises on a malformed file."""
    n = len(REGISTRY_COLUMNS)
    parsed = parse_records(assemble_records(lines), REGISTRY_COLUMNS, 1, n + 1, spare_empty=True)
    return check_records(parsed, "registry").select(*REGISTRY_COLUMNS)


def type_records(lines: DataFrame) -> DataFrame:
    """Aircraft type records from the type file's lines; raises unless every record has 8 fields."""
    n = len(TYPE_COLUMNS)
    parsed = parse_records(assemble_records(lines), TYPE_COLUMNS, n, n, spare_empty=False)
    return check_records(parsed, "aircraft types").select(*TYPE_COLUMNS)


def write_lookup(records: DataFrame, path: str) -> None:
    """Store a lookup table once as Parquet, so later reads are splittable and pruned."""
    records.write.mode("errorifexists").parquet(path)


def load_registry(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Load the registry file and store it; returns the stored table."""
    write_lookup(registry_records(spark.read.parquet(lines_path)), out_path)
    return spark.read.parquet(out_path)


def load_types(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Load the aircraft type file and store it; returns the stored table."""
    write_lookup(type_records(spark.read.parquet(lines_path)), out_path)
    return spark.read.parquet(out_path)
