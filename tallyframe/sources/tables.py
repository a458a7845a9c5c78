"""Declared schemas and readers for the credit and value tables.

Tables are Parquet datasets named `{root}/{name}.parquet` (a file or a folder); CSV with a header
is read with the same declared schema, never inferred. Readers only declare plans: projection and
filters written later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.columns import quote
from tallyframe.functions.moments import project

APPLICATION_COLUMNS = (
    "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, "
    "CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
    "NAME_EDUCATION_TYPE string, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, "
    "DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REG_CITY_NOT_WORK_CITY int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, "
    "EXT_SOURCE_3 double, APARTMENTS_AVG double, BASEMENTAREA_AVG double, ELEVATORS_AVG double, "
    "NONLIVINGAREA_AVG double, YEARS_BUILD_AVG double, DAYS_LAST_PHONE_CHANGE double, "
    "AMT_REQ_CREDIT_BUREAU_YEAR double"
)

# Declared schemas of the credit tables (DDL). The test split has the same columns without TARGET.
CREDIT_SCHEMAS: dict[str, str] = {
    "application_train": APPLICATION_COLUMNS,
    "application_test": APPLICATION_COLUMNS.replace(" TARGET int,", ""),
    "bureau": (
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT bigint, "
        "CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, "
        "AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, AMT_ANNUITY double"
    ),
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, "
        "HOUR_APPR_PROCESS_START bigint, RATE_DOWN_PAYMENT double, NAME_CONTRACT_STATUS string, "
        "DAYS_DECISION bigint, CNT_PAYMENT double, DAYS_FIRST_DRAWING double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_DRAWINGS_OTHER_CURRENT double, AMT_DRAWINGS_POS_CURRENT double, AMT_PAYMENT_CURRENT double, "
        "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, CNT_DRAWINGS_OTHER_CURRENT double, "
        "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}

CREDIT_TABLES = tuple(CREDIT_SCHEMAS)
HISTORY_TABLES = ("bureau", "previous_application", "credit_card_balance", "pos_cash_balance", "installments_payments")
VALUE_TABLES = ("value_train", "value_test")
COLUMN_GROUPS_SCHEMA = "group_no int, col_pos int, column_name string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset, or a CSV file with a header, under an optional declared schema.

    Declared columns are found by name, in whatever order the file holds them, and cast (see
    `load_declared`); the scan keeps its column pruning and filter pushdown.
    """
    if path.lower().endswith(".csv"):
        df = spark.read.csv(path, header=True, inferSchema=schema is None)
    else:
        df = spark.read.parquet(path)
    return df if schema is None else as_declared(df, schema)


def as_declared(df: DataFrame, schema: str | T.StructType) -> DataFrame:
    """The table, batch or stream, under its declared schema: NaN and unparseable values as NULL."""
    return project(df, _declared(df, schema)[0])


def declared_fields(schema: str | T.StructType) -> list[T.StructField]:
    st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return list(st.fields)


def _declared(df: DataFrame, schema: str | T.StructType) -> tuple[list[str], str]:
    """SQL projection to the declared types (NaN as NULL) and a SQL flag for values that failed to parse.

    Stored columns that the schema does not declare are kept after the declared ones; declared
    columns missing from storage are NULL. Expressions are SQL strings so that a projection of
    thousands of columns is planned in one call.
    """
    stored = dict(df.dtypes)
    exprs, bad, declared = [], [], set()
    for f in declared_fields(schema):
        declared.add(f.name)
        target = f.dataType.simpleString()
        q = quote(f.name)
        if f.name not in stored:
            exprs.append(f"CAST(NULL AS {target}) AS {q}")
            continue
        value = q if stored[f.name] == target else f"try_cast({q} AS {target})"
        if stored[f.name] != target:
            bad.append(f"({q} IS NOT NULL AND {value} IS NULL)")
        if target in ("double", "float"):
            value = f"CAST(nanvl({value}, CAST(NULL AS DOUBLE)) AS {target})"
        exprs.append(f"{value} AS {q}")
    exprs += [quote(c) for c in df.columns if c not in declared]
    return exprs, (" OR ".join(bad) if bad else "false")


def tag_declared(df: DataFrame, schema: str | T.StructType, key: str | None = "SK_ID_CURR") -> DataFrame:
    """The table under its declared schema plus `_bad`: a NULL key or a value that did not parse."""
    exprs, bad = _declared(df, schema)
    if key is not None:
        bad = f"({bad}) OR {quote(key)} IS NULL"
    return project(df, [*exprs, f"({bad}) AS _bad"])


def load_declared(df: DataFrame, schema: str | T.StructType, key: str | None = "SK_ID_CURR") -> tuple[DataFrame, DataFrame]:
    """Split a stored table into (loaded, quarantined) under a declared schema.

    Quarantined rows have a NULL key or a stored value that does not parse as its declared type; they
    keep the values and types they are stored with.
    """
    bad = _declared(df, schema)[1]
    if key is not None:
        bad = f"({bad}) OR {quote(key)} IS NULL"
    tagged = tag_declared(df, schema, key)
    return tagged.where(~F.col("_bad")).drop("_bad"), df.where(bad)


def read_credit_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One credit table under its declared schema, NaN as NULL, rows without a key dropped."""
    loaded, _ = load_declared(spark.read.parquet(table_path(root, name)), CREDIT_SCHEMAS[name])
    return loaded


def value_schema(feature_names: Sequence[str], with_target: bool) -> str:
    """All-double declared schema of a value table: ID string, target double, features double."""
    cols = ["ID string"] + (["target double"] if with_target else []) + [f"`{c}` double" for c in feature_names]
    return ", ".join(cols)


def read_with_position(spark: SparkSession, path: str, name: str = "position",
                       schema: str | T.StructType | None = None) -> DataFrame:
    """Read a Parquet dataset and add the zero-based row position in storage order.

    Storage order is files in name order, rows in file order. Each row's index inside its file
    comes from the scan's `_metadata.row_index`; per-file offsets come from a table with one row
    per file (broadcast, its size bounded by the file count), so no step sees more than one
    file's rows at a time. With `schema`, columns are cast to their declared types.
    """
    df = spark.read.parquet(path)
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_ri"))
    per_file = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per file: the window below orders file names, not data rows.
    by_name = Window.partitionBy(F.lit(0)).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(by_name), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_file", "left")
    exprs = [quote(c) for c in df.columns] if schema is None else _declared(df, schema)[0]
    return project(out, [*exprs, f"CAST(_offset + _ri AS BIGINT) AS {quote(name)}"])


def stack_splits(parts: Mapping[str, DataFrame], split_col: str = "split") -> DataFrame:
    """Union by column name with a split tag; columns missing from a part become NULL."""
    out = None
    for split, df in parts.items():
        tagged = df.withColumn(split_col, F.lit(split))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
