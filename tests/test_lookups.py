"""Loads of CSV files kept as line tables."""

import pytest
from skytrail.sources import csvlines


def lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_no long, text string")


from hypothesis import given, settings
from hypothesis import strategies as st

_VALUE = st.sampled_from(["", "a", "b c", 'say "hi"', "x,y", "line\nbreak", '"', "Süd"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_VALUE, min_size=3, max_size=3), min_size=1, max_size=12), st.sampled_from([1, 2, 3, 50]))
def test_record_assembly_matches_csv_module(spark, records, chunk):
    import csv
    import io

    from skytrail.sources.csvlines import assemble_records, parse_records

    # Made-up records; values are quoted when they need it, as a CSV writer does.
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(["c1", "c2", "c3"])
    writer.writerows(records)
    text = buf.getvalue().rstrip("\n")
    physical = text.split("\n")
    got = parse_records(assemble_records(lines(spark, physical), chunk_lines=chunk), ["c1", "c2", "c3"], 3, 3, False)
    want = [tuple(v if v != "" else None for v in r) for r in csv.reader(io.StringIO(text, newline=""))][1:]
    rows = sorted((tuple(r[:3]) for r in got.select("c1", "c2", "c3").collect()), key=repr)
    assert rows == sorted(want, key=repr)
    assert got.where("_problem IS NOT NULL").count() == 0


def test_long_quoted_value_loads(spark):
    # A made-up note of a million characters with doubled quotes.
    note = 'a ""note"", ' * 80_000
    got = csvlines.parse_records(
        csvlines.assemble_records(lines(spark, ["a,b", f'1,"{note}', 'end"'])), ["a", "b"], 2, 2, False
    ).collect()
    assert [(r.a, r.b, r._problem) for r in got] == [("1", note.replace('""', '"') + "\nend", None)]


def test_quote_that_is_never_closed_fails_before_records_are_built(spark):
    with pytest.raises(ValueError, match="never closed"):
        csvlines.assemble_records(lines(spark, ["a,b", '1,"open', "2,x"]))
