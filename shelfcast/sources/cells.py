"""Typing the text cells of delimited files, and naming those that do not fit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import parse_date

# Tokens a delimited-text export uses for a missing value; all of them read as NULL.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "-NaN", "-nan")

MISFIT = "misfit"    # which cells of a record do not fit their column, NULL when all do
BROKEN = "__broken"  # the text of a record whose number of fields is wrong

WHOLE = r"^-?[0-9]+(\.0+)?\z"  # a column with a gap is often exported with decimals, such as 12.0
DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
SCIENTIFIC = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def present(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """The text, or NULL where it is a missing-value token."""
    return F.when(~text.isin(*missing), text)


def typed(text: Column, dtype: T.DataType, date_format: str | None = None, scientific: bool = True) -> Column:
    """The value that text states in a type, or NULL where it does not fit."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return parse_date(text, date_format)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(text.rlike(WHOLE), F.substring_index(text, ".", 1)).try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(SCIENTIFIC if scientific else DECIMAL), text).try_cast(dtype)
    return text.try_cast(dtype)


def typed_cells(records: DataFrame, schema: T.StructType, keep: Sequence[str] = (),
                missing: Sequence[str] = MISSING_TOKENS, date_format: str | None = None,
                scientific: bool = True) -> DataFrame:
    """Text columns typed by ``schema``, after the ``keep`` columns, with a last column ``misfit``.

    A cell that does not fit becomes NULL and is named in ``misfit`` with its text. So is a record with a wrong number of
    fields, if ``records`` has its text in the column ``__broken``. ``date_format`` is the pattern of DATE columns,
    and ``scientific`` accepts numbers such as 1e-05.
    """
    texts = [present(F.col(f"`{f.name}`"), missing).alias(f"__text{i}") for i, f in enumerate(schema.fields)]
    broken = [BROKEN] if BROKEN in records.columns else []
    cells = records.select(*keep, *broken, *texts)
    values, problems = [], []
    if broken:
        problems.append(F.when(F.col(BROKEN).isNotNull(), F.concat(F.lit("wrong number of fields: "), BROKEN)))
    for i, field in enumerate(schema.fields):
        values.append(typed(F.col(f"__text{i}"), field.dataType, date_format, scientific).alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            label = F.lit(f"{field.name} is not {field.dataType.simpleString()}: ")
            unfit = F.col(f"__text{i}").isNotNull() & F.col(f"`{field.name}`").isNull()
            problems.append(F.when(unfit, F.concat(label, f"__text{i}")))
    misfit = F.concat_ws("; ", *problems) if problems else F.lit("")
    found = cells.select("*", *values).withColumn(MISFIT, misfit)
    return found.select(*keep, *[F.col(f"`{c}`") for c in schema.names], F.when(F.col(MISFIT) != "", F.col(MISFIT)).alias(MISFIT))


def split_records(files: DataFrame, content: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The records of whole CSV files that lie in the text column ``content``, one row each, as text columns ``names``.

    The first record of each file is its header and is left out, and so are blank lines. Line breaks inside double quotes
    belong to the text. A record with a wrong number of fields has its text in the column ``__broken``.
    """
    record = r'(?:[^"\n]++|"(?:[^"]++|"")*+")++'
    lines = F.regexp_extract_all(F.col(content), F.lit(record), F.lit(0))
    schema = ", ".join(f"`{c}` STRING" for c in [*names, BROKEN])
    rows = files.select(*keep, F.explode(F.slice(lines, F.lit(2), F.greatest(F.size(lines), F.lit(1)))).alias("__record"))
    options = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN, "multiLine": "true"}
    parsed = F.from_csv("__record", schema, options)
    return rows.select(*keep, parsed.alias("__r")).select(*keep, "__r.*")
