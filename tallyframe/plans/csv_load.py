"""Loading the credit and value tables from CSV files, with totals to check the load by."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.columns import quote, sql_string
from tallyframe.functions.moments import grouped, project
from tallyframe.sources.stages import StageStore, input_fingerprint, shared_dir
from tallyframe.sources.tables import CREDIT_SCHEMAS, tag_declared, value_schema

MALFORMED = "_malformed"
# Beside a table's own columns: whether the row was set aside, and then its text as found in the file.
KEPT_BESIDE = ("quarantined", "stored_text")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, by header name, with empty fields as null.

    Lines with too few or too many fields are kept whole in `_malformed`. Quoted fields may hold line
    breaks, so that one task reads a whole file: store a large table as many files.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False}
    names = [*spark.read.csv(path, **options).columns, MALFORMED]
    schema = ", ".join(f"{quote(c)} string" for c in names)
    return spark.read.csv(path, schema=schema, columnNameOfCorruptRecord=MALFORMED, **options)


def table_schema(name: str, columns: list[str]) -> str:
    """The declared schema of a credit table, or of a value table with these columns."""
    if name in CREDIT_SCHEMAS:
        return CREDIT_SCHEMAS[name]
    return value_schema([c for c in columns if c not in ("ID", "target")], "target" in columns)


def load_csv_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The table as written under its declared types, from one pass over its files.

    Rows with a field that doesn't parse are `quarantined` and hold their fields in `stored_text`.
    """
    def build() -> DataFrame:
        text = read_csv_text(spark, path)
        schema = table_schema(name, [c for c in text.columns if c != MALFORMED])
        tagged = tag_declared(text.select("*", F.struct("*").alias("stored_text")), schema, key=None)
        bad = F.col("_bad") | F.col(MALFORMED).isNotNull()
        return tagged.withColumns({"quarantined": bad, "stored_text": F.when(bad, F.col("stored_text"))}).drop("_bad", MALFORMED)

    done = StageStore(spark, f"{shared_dir(spark)}/tallyframe_stages").run(
        f"csv_{name}", input_fingerprint(spark, [path], {"stage": "csv_load", "table": name}), build
    )
    return spark.read.parquet(done.path)


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """Per column of a loaded table: its non-null values and their sum, or the sum of text lengths."""
    columns = [(c, t) for c, t in table.dtypes if c not in KEPT_BESIDE]
    sums = ["count_if(NOT quarantined) AS loaded_rows", "count_if(quarantined) AS quarantined_rows"]
    for i, (c, kind) in enumerate(columns):
        loaded = f"CASE WHEN NOT quarantined THEN {quote(c)} END"
        size = f"length({loaded})" if kind == "string" else loaded
        sums += [f"count({loaded}) AS n{i}", f"coalesce(sum(CAST({size} AS DOUBLE)), 0D) AS t{i}"]
    cells = ", ".join(f"{sql_string(c)}, n{i}, t{i}" for i, (c, _) in enumerate(columns))
    return project(grouped(table, [], sums), [
        f"{sql_string(name)} AS `table`", "loaded_rows", "quarantined_rows",
        f"stack({len(columns)}, {cells}) AS (`column`, non_null, control_total)",
    ]).select("table", "column", "loaded_rows", "quarantined_rows", "non_null", "control_total")


def load_csv_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load each named table from its CSV files and report the control totals of every column."""
    return reduce(DataFrame.unionByName, [control_totals(n, load_csv_table(spark, n, p)) for n, p in paths.items()])
