"""Comma-separated text: writing a table out and loading it back with declared types or with types found from its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aerowx.sources.tables import schema_of


FILE_ROWS = 1_000_000
#: Rows that are looked at before all others to rule types out; what is left is tried on every row.
FIRST_ROWS = 1_000
#: Stands for a quoted empty field while reading, since an unquoted one is NULL; a private-use character.
QUOTED_EMPTY = "\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    """Header line, fields quoted where they hold a comma or quote, dates ``yyyy-MM-dd``,
    NULL as an empty field and an empty text as ``""``; blanks around text are kept.

    Texts may hold line breaks, so a file is read by one task; rows are spread
    over files of at most ``FILE_ROWS``."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def load_typed_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Reads comma-separated files into the declared types; a value that does not fit fails the load.

    ``FAILFAST`` turns any malformed line or unparsable value into an error
    of the whole load instead of a silent NULL.  Quoted texts may hold line
    breaks; a file is therefore read by one task, and many files in parallel.
    """
    rows = (spark.read.schema(schema_of(ddl))
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd").option("nullValue", "").option("emptyValue", QUOTED_EMPTY)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").option("multiLine", True)
            .csv(path))
    return rows.select(*[F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c) if kind == "string" else c
                         for c, kind in rows.dtypes])


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header line, quoted fields, column types inferred from the data.

    Inference reads the files once more before the load; when the types are
    known, :func:`load_typed_csv` avoids that pass and fails on bad values.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').option("sep", sep).csv(path))


#: Types that a column of text can turn out to have, each with the form that its fields take; the first that fits wins.
FIELD_FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp_ntz": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$",
}


def _fits(field: Column, kind: str) -> Column:
    """Whether a non-empty field is written like a value of the type and is one (2021-02-30 isn't)."""
    return field.rlike(FIELD_FORMS[kind]) & field.try_cast(kind).isNotNull()


def read_text_fields(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every field as text under lower-case column names; an empty field, quoted or not, is NULL.

    Quoted fields may hold separators, quotes and line breaks, so a file is
    read by one task, and many files in parallel.  A line with another number
    of fields than the header fails the load.
    """
    rows = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))
    rows = rows.toDF(*[c.lower() for c in rows.columns])
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])


def _fitting_counts(fields: DataFrame, kinds: dict[str, list[str]]) -> Row:
    """``rows``, the fields ``n<i>`` of each column that are not empty, and how many of them fit each of its ``kinds``."""
    measures = [F.count(F.lit(1)).alias("rows")]
    for i, (name, tried) in enumerate(kinds.items()):
        field = F.col(f"`{name}`")
        measures.append(F.count(field).alias(f"n{i}"))
        measures += [F.count_if(_fits(field, kind)).alias(f"{kind}{i}") for kind in tried]
    return fields.agg(*measures).first()


def _possible(counts: Row, kinds: dict[str, list[str]]) -> dict[str, list[str]]:
    """The kinds of each column that fit all its counted fields."""
    return {name: [kind for kind in tried if counts[f"{kind}{i}"] == counts[f"n{i}"]] for i, (name, tried) in enumerate(kinds.items())}


def describe_fields(fields: DataFrame) -> DataFrame:
    """``column_name, inferred_type, row_count, missing_count`` of a table of text fields, from all its rows.

    A type fits a column if it fits every field that is not empty, in whichever
    file it stands; a column that no type fits, or that holds only empty
    fields, is ``string``.  Texts such as ``NA`` count as text.

    One field is enough to rule a type out, so the first rows rule out most of
    them.  All rows are then tried with the first type left for each column;
    columns that it does not fit after all are read once more for the others.
    """
    every = {name: [*FIELD_FORMS] for name in fields.columns}
    left = _possible(_fitting_counts(fields.limit(FIRST_ROWS), every), every)
    first = {name: kinds[:1] for name, kinds in left.items()}
    counts = _fitting_counts(fields, first)
    found = _possible(counts, first)
    others = {name: left[name][1:] for name in left if not found[name] and left[name][1:]}
    if others:
        found |= _possible(_fitting_counts(fields, others), others)
    rows = []
    for i, name in enumerate(fields.columns):
        filled = counts[f"n{i}"]
        rows.append((name, found[name][0] if filled and found[name] else "string", counts["rows"], counts["rows"] - filled))
    return fields.sparkSession.createDataFrame(rows, "column_name string, inferred_type string, row_count bigint, missing_count bigint")


def load_inferred_csv(spark: SparkSession, path: str, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path`` with the types found from their content, and :func:`describe_fields` of them."""
    fields = read_text_fields(spark, path, sep)
    found = describe_fields(fields).collect()  # one row for each column
    typed = fields.select(*[F.col(f"`{r.column_name}`").cast(r.inferred_type).alias(r.column_name) for r in found])
    return typed, spark.createDataFrame(found, "column_name string, inferred_type string, row_count bigint, missing_count bigint")
