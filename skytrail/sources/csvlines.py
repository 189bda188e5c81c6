"""CSV files stored as one row per physical line: (line_no, text).

A quoted value may hold line feeds, so a record can span lines. A line ends
a record when the number of double quotes up to and including it is even.
That count is a running sum over line numbers; it is computed in parallel
per chunk of lines, with a small per-chunk summary carrying the count across
chunk edges, so no single task reads the whole file. Records are then split
into fields with a regular expression: a field is either quoted (doubled
quotes inside) or plain text without commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES = 200_000

# A field after its leading comma: a quoted value with doubled quotes inside, or plain
# text up to the next comma. The record gets a comma in front, so every field has one.
# The possessive runs keep long quoted values off the matcher's stack.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"$'


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Group physical lines into records: (record_line, text), in file terms.

    Fails at once if a quote is never closed: all later lines would be one record.
    """
    quotes = F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    if (lines.agg(F.sum(quotes)).first()[0] or 0) % 2:
        raise ValueError("malformed records (a quote is never closed)")
    staged = lines.select(
        "line_no",
        "text",
        (quotes % 2).cast("long").alias("_odd"),
        F.floor((F.col("line_no") - 1) / chunk_lines).cast("long").alias("_chunk"),
    )
    inner = Window.partitionBy("_chunk").orderBy("line_no")
    running = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("_odd_so_far", F.sum("_odd").over(running))
    chunks = staged.groupBy("_chunk").agg(F.sum("_odd").alias("_odd_total"))
    # One row per chunk: the running sum over chunks is tiny.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_odd_before", F.coalesce(F.sum("_odd_total").over(earlier), F.lit(0)))
    staged = staged.join(chunks.select("_chunk", "_odd_before"), "_chunk")
    opens = ((F.col("_odd_before") + F.col("_odd_so_far") - F.col("_odd")) % 2) == 0
    staged = staged.withColumn("_opens", F.when(opens, F.col("line_no"))).withColumn(
        "_local", F.max("_opens").over(running)
    )
    starts = staged.groupBy("_chunk").agg(F.max("_opens").alias("_last_open"))
    starts = starts.withColumn("_carry", F.max("_last_open").over(earlier))
    staged = staged.join(starts.select("_chunk", "_carry"), "_chunk").withColumn(
        "record_line", F.coalesce("_local", "_carry")
    )
    return staged.groupBy("record_line").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n"
        ).alias("text")
    )


def split_fields(record: Column) -> Column:
    """Array of raw field texts of one record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone; empty (quoted or not) is NULL."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_records(records: DataFrame, columns: list[str], min_fields: int, max_fields: int, spare_empty: bool) -> DataFrame:
    """Split records into named STRING columns and flag malformed ones in ``_problem``.

    Records with fewer than ``columns`` fields are padded with NULL when
    ``min_fields`` allows it. With ``spare_empty`` one extra, empty field is
    ignored. The header (the record on line 1) and blank records are skipped.
    """
    fields = split_fields(F.col("text"))
    body = records.where((F.col("record_line") > 1) & (F.col("text") != "")).withColumn("_fields", fields)
    n = F.size("_fields")
    quoted_ok = F.forall(
        "_fields",
        lambda f: F.when(f.startswith('"'), f.rlike(QUOTED_PATTERN)).otherwise(~f.contains('"')),
    )
    rejoined = F.array_join("_fields", ",") == F.col("text")
    values = [F.get(F.col("_fields"), i).alias(f"_raw{i}") for i in range(len(columns) + 1)]
    staged = body.select("record_line", "text", "_fields", *values)

    problem = (
        F.when(~(rejoined & quoted_ok), F.lit("broken quote"))
        .when(n < min_fields, F.lit("too few fields"))
        .when(n > max_fields, F.lit("too many fields"))
    )
    if spare_empty:
        spare = unquote(F.col(f"_raw{len(columns)}"))
        problem = problem.when((n == len(columns) + 1) & spare.isNotNull(), F.lit("value in spare field"))
    return staged.select(
        "record_line",
        *[unquote(F.col(f"_raw{i}")).alias(c) for i, c in enumerate(columns)],
        problem.alias("_problem"),
    )


def check_records(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the load, before anything is written, if any record is malformed."""
    bad = parsed.where(F.col("_problem").isNotNull()).select("record_line", "_problem").limit(5).collect()
    if bad:
        details = ", ".join(f"line {r['record_line']}: {r['_problem']}" for r in bad)
        raise ValueError(f"{what}: malformed records ({details})")
    return parsed.drop("_problem")
