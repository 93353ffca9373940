"""Flat JSON messages as column expressions.

Encoding and decoding run as Spark projections (``to_json`` / ``from_json``)
instead of per-row Python callbacks, so a topic of any size is converted in
the JVM, partition by partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
END = "_end_of_value"


def encode(columns: dict[str, Column]) -> Column:
    """One flat JSON object per row; nulls are written as JSON null.

    ``columns`` maps wire keys to value expressions, in wire order. Doubles
    are written with the shortest text that reads back to the same value.
    """
    return F.to_json(F.struct(*[c.alias(k) for k, c in columns.items()]),
                     {"ignoreNullFields": "false"})


def decode(value: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a struct of ``schema`` plus a corruption flag.

    Keys are matched exactly and case-sensitively; absent keys and JSON
    nulls become null and unknown keys are ignored. ``NaN`` literals are
    accepted. A value that is not one complete JSON object (or whose fields
    do not have the declared types) keeps its text in ``_corrupt_record``.
    """
    value = F.col(value) if isinstance(value, str) else value
    full = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType()), T.StructField(END, T.StringType())])
    # The parser ignores what follows a complete value. Read as the first of two
    # array elements, a value with anything behind it leaves no second one, or
    # more; the second holds a number that the value cannot know.
    end = F.xxhash64(value).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{END}":"'), end, F.lit('"}]')), T.ArrayType(full), {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "allowNonNumericNumbers": "true",
        "allowSingleQuotes": "false",
    })
    names = [*schema.fieldNames(), CORRUPT]
    bad = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
                   F.coalesce(value, F.lit("")).alias(CORRUPT))
    # The one-element array binds the parser's result, so that it runs once.
    return F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & p[0].isNotNull() & (p[1][END] == end), F.struct(*[p[0][n].alias(n) for n in names])).otherwise(bad))[0]
