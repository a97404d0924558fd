"""Import of CSV files that another tool wrote, with its own column order and its own number and date forms.

Columns are found by their header, and every field is parsed leniently for its declared type: a whole number
may look like ``3.0``, a flag like ``True``, ``yes`` or ``1``, a time may have a blank or a ``T`` in the middle.
A field that can't be read becomes null and never fails the load.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.time import trim_space

#: All digits of any long, and enough decimals to tell whether a number is whole.
_EXACT = "decimal(38,18)"


def _whole_number(text: Column, kind: str) -> Column:
    """Whole numbers with or without decimals or an exponent; those with a fraction are unreadable."""
    exact = F.coalesce(text.try_cast(_EXACT), text.try_cast("double").try_cast(_EXACT))
    return F.when(exact == F.floor(exact), F.floor(exact).try_cast(kind))


def _flag(text: Column) -> Column:
    return F.regexp_replace(text, r"\.0*$", "").try_cast("boolean")


def _number(text: Column, kind: str) -> Column:
    """A floating-point number. Tools write a missing value as NaN, so that is null."""
    return F.nanvl(text.try_cast(kind), F.lit(None).cast(kind))


def parse_field(text: Column, kind: T.DataType) -> Column:
    """The text of one field as a value of the declared type, or null. Strings stay as they are."""
    if isinstance(kind, T.StringType):
        return text
    trimmed = trim_space(text)
    if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return _whole_number(trimmed, kind.simpleString())
    if isinstance(kind, T.BooleanType):
        return _flag(trimmed)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return _number(trimmed, kind.simpleString())
    return trimmed.try_cast(kind)


def _places(headers: Sequence[str]) -> dict[str, int]:
    """The place of each header. Spark adds its place to a header that occurs repeatedly; the first one counts."""
    plain = [name.removesuffix(str(i)).strip().lower() for i, name in enumerate(headers)]
    repeated = {name: plain.index(name) for name, times in Counter(plain).items() if times > 1}
    return repeated | {name.strip().lower(): i for i, name in reversed(list(enumerate(headers)))}


def import_csv(spark: SparkSession, path: str, schema: T.StructType,
               parsers: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Load CSV files with a header into the columns of ``schema``, in its order and with its types.

    Headers match whatever their case and outer spaces, the first one of equal names counts, other columns
    are ignored, and a missing one is null. An empty field is null, quoted or not. Quotes are doubled inside
    quoted text, which may hold commas and line breaks. ``parsers`` replaces the parsing of some columns by
    functions of their text. All files under ``path`` must share one header. Because records may span lines, one
    task reads each file: ask for large exports in several files.
    """
    raw = spark.read.options(header="true", quote='"', escape='"', multiLine="true", encoding="UTF-8").csv(path)
    places = _places(raw.columns)
    raw = raw.toDF(*map(str, range(len(raw.columns))))
    fields = []
    for field in schema.fields:
        place = places.get(field.name.lower())
        if place is None:
            fields.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.nullif(F.col(str(place)), F.lit(""))
        parse = (parsers or {}).get(field.name)
        fields.append((parse(text) if parse else parse_field(text, field.dataType)).alias(field.name))
    return raw.select(*fields)
