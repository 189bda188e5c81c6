"""Exported history: flat message rows of an older system, and their backfill.

The export carries its own schema (Avro or Parquet). The backfill casts the
23 flat columns strictly to the fact schema and keeps the stored session
names; it does not validate, re-sessionize or deduplicate. One value that
cannot be cast fails the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from skytrail.schemas import FLAT_COLUMNS, FLAT_TYPES

# Avro is read and written through its file format class; the short name needs
# the separate connector package registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_TIME_OF_DAY = r"^([0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,6}))?$"


def read_export(spark: SparkSession, path: str, fmt: str = "avro") -> DataFrame:
    """Read export files (a folder or a wildcard) with the schema embedded in them."""
    reader = spark.read.format(AVRO_FORMAT if fmt == "avro" else fmt)
    return reader.load(path)


def write_export(rows: DataFrame, path: str, fmt: str = "avro") -> None:
    """Write flat rows as export files, every column as text (NULL stays NULL)."""
    text = rows.select(*[_as_text(c, FLAT_TYPES[c]).alias(c) for c in FLAT_COLUMNS])
    text.write.format(AVRO_FORMAT if fmt == "avro" else fmt).mode("errorifexists").save(path)


def _as_text(name: str, dtype) -> Column:
    col = F.col(name)
    if dtype.typeName() == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def _time_text(col: Column) -> Column:
    """HH:mm:ss with 0-6 fraction digits -> HH:mm:ss.SSSSSS; anything else fails the job."""
    ok = col.rlike(_TIME_OF_DAY) & F.try_to_timestamp(
        F.concat(F.lit("1970-01-01 "), F.regexp_extract(col, _TIME_OF_DAY, 1)), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    fixed = F.concat(
        F.regexp_extract(col, _TIME_OF_DAY, 1), F.lit("."), F.rpad(F.regexp_extract(col, _TIME_OF_DAY, 3), 6, "0")
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).when(ok, fixed).otherwise(
        F.raise_error(F.concat(F.lit("not a time of day: "), col))
    )


def _strict(source: Column, value: Column, name: str) -> Column:
    """The cast value, failing the job when a non-NULL source gives NULL (whatever the ANSI setting)."""
    return F.when(source.isNotNull() & value.isNull(), F.raise_error(F.concat(
        F.lit(f"cannot cast {name}: "), source.cast("string")))).otherwise(value)


def cast_history(history: DataFrame) -> DataFrame:
    """Cast exported rows to the flat fact schema, strictly.

    Integers: numbers are rounded half away from zero, text is read as a
    base-10 integer. Dates are yyyy-MM-dd. Times get six fraction digits.
    """
    missing = [c for c in FLAT_COLUMNS if c not in history.columns]
    if missing:
        raise ValueError(f"history export lacks columns: {missing}")
    source = {f.name: f.dataType for f in history.schema.fields}
    out = []
    for name in FLAT_COLUMNS:
        col, target, src = F.col(name), FLAT_TYPES[name], source[name]
        kind = target.typeName()
        if kind == "long":
            value = F.round(col).try_cast("bigint") if isinstance(src, NumericType) else col.try_cast("bigint")
            value = _strict(col, value, name)
        elif kind == "double":
            value = _strict(col, col.try_cast("double"), name)
        elif kind == "date":
            parsed = F.try_to_date(col, "yyyy-MM-dd") if isinstance(src, StringType) else col.try_cast("date")
            value = _strict(col, parsed, name)
        elif name in ("TMG", "TML"):
            value = _time_text(col.cast("string"))
        else:
            value = col.cast("string")
        out.append(value.alias(name))
    return history.select(*out)


def history_quality(history: DataFrame) -> DataFrame:
    """Per day of an export, checks to run before a backfill appends it.

    ``rows``; ``repeated_rows``, rows beyond the first of exactly equal rows;
    ``unnamed``, rows with a NULL or empty session name; ``lower_case_hex``,
    addresses not in upper case. Exact repeats are found by grouping on the
    whole row (combined map-side), not on the aircraft.
    """
    copies = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("_copies"))
    named = F.col("SessionID").isNotNull() & (F.col("SessionID") != "")
    return copies.groupBy(F.col("DMG").alias("day")).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.sum(F.when(~named, F.col("_copies")).otherwise(0)).alias("unnamed"),
        F.sum(F.when(F.col("Hex") != F.upper("Hex"), F.col("_copies")).otherwise(0)).alias("lower_case_hex"),
    )
