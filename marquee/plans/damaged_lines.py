"""Loading delimited text in which some lines are broken.

Each line is judged by itself: a quote that is never closed ends with its line
and cannot swallow the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.outputs import OutputStore

# A field in quotes, with inner quotes doubled, or one without any.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LOADED, BROKEN = "loaded", "broken_lines"


def parsed_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """``line``, ``keep``, ``problem`` and the columns of ``schema`` for every line of ``lines`` (column ``value``) but headers.

    Problems are ``open_quote``, ``stray_quote`` (text beside a quoted field),
    ``extra_field``, ``missing_field`` and ``bad_value`` (not of its column's
    type).  Good lines have none, and broken ones no values.  An empty field
    is NULL, but one in quotes is an empty string.
    """
    names, line = schema.fieldNames(), F.col("line")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1))
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    n = F.size("fields")
    layout = (
        F.when(line.rlike(f"^{FIELD}(?:,{FIELD})*+$"), F.when(n > len(names), "extra_field").when(n < len(names), "missing_field"))
        .when(quotes % 2 == 1, "open_quote").otherwise("stray_quote")
    )
    inner = lambda x: F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    text = F.transform("fields", lambda x: F.when(x.startswith('"'), inner(x)).when(x != "", x))
    split = lines.where(F.col("value") != ",".join(names)).select(F.col("value").alias("line"), *keep).withColumn("fields", fields)
    split = split.select("line", *keep, layout.alias("layout"), text.alias("fields"))
    value = {f.name: F.get("fields", F.lit(i)).try_cast(f.dataType) for i, f in enumerate(schema)}
    bad = F.lit(False)
    for i, name in enumerate(names):
        bad = bad | (F.get("fields", F.lit(i)).isNotNull() & value[name].isNull())
    problem = F.coalesce("layout", F.when(bad, "bad_value"))
    return split.select("line", *keep, problem.alias("problem"), *[F.when(problem.isNull(), v).alias(name) for name, v in value.items()])


def load_lines(lines: DataFrame, schema: T.StructType, store: OutputStore) -> DataFrame:
    """Store good lines as rows of ``schema`` and broken ones with their problem, and account for each distinct line.

    ``lines`` is what ``spark.read.text`` returns.  Both tables are published
    together as ``loaded`` and ``broken_lines``, repeated lines as often as
    they came.  Returns ``line``, ``copies``, ``problem`` and the values read.
    """
    parsed = parsed_lines(lines, schema)
    names = schema.fieldNames()
    store.publish({
        LOADED: parsed.where("problem is null").select(*names),
        BROKEN: parsed.where("problem is not null").select("line", "problem"),
    })
    distinct = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    return parsed_lines(distinct, schema, ("copies",))
