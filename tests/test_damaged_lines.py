"""Broken lines are told apart and never touch their neighbours. The texts are made up and damaged on purpose."""

from __future__ import annotations

from pyspark.sql import types as T

from marquee.plans.damaged_lines import BROKEN, LOADED, load_lines
from marquee.plans.outputs import OutputStore

SCHEMA = T.StructType().add("id", "long").add("name", "string").add("note", "string").add("active", "integer")


def test_each_line_is_judged_by_itself(spark, scratch):
    good = {
        '1,"O\'KALO","5 Mira Road, Unit 3",1': (1, "O'KALO", "5 Mira Road, Unit 3", 1),
        '2," a ""b"" \\","",': (2, ' a "b" \\', "", None),
        ',plain,"""",0': (None, "plain", '"', 0),
        '3,"' + 'x""' * 20_000 + '",,1': (3, 'x"' * 20_000, None, 1),
    }
    broken = {
        '4,"A","': "open_quote", '5,"A"",b,1': "open_quote", '6,"A","b",1,x': "extra_field", '7,"A","b"': "missing_field",
        '8,"A"b,"c",1': "stray_quote", 'x,"A","b",1': "bad_value", "": "missing_field",
    }
    lines = ["id,name,note,active", *good, *broken, '4,"A","', '1,"O\'KALO","5 Mira Road, Unit 3",1']
    store = OutputStore(spark, scratch)
    rows = {r.line: r for r in load_lines(spark.createDataFrame([(x,) for x in lines], "value string"), SCHEMA, store).collect()}
    assert {k: tuple(rows[k])[2:] for k in good} == {k: (None, *v) for k, v in good.items()}
    assert {k: tuple(rows[k])[2:] for k in broken} == {k: (v, None, None, None, None) for k, v in broken.items()}
    assert len(rows) == len(good) + len(broken) and [rows[k].copies for k in ('4,"A","', '7,"A","b"')] == [2, 1]
    assert store.read(LOADED).schema == SCHEMA and store.read(LOADED).count() == 5 and store.read(BROKEN).count() == 8
