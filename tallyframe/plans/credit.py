"""Credit-default workload: applicant feature tables built from five history tables.

Each public function with the signature (spark, data_dir) is a complete job over the tables in
`data_dir` (`{name}.parquet`). Feature builders that take DataFrames are the reusable pieces;
the jobs only read tables and compose them.

Feature families:

- application row features: placeholders to NULL, fourteen ratios, a weighted external score and
  row statistics of the three external scores;
- application group statistics (per split) and the deviations of each row from them;
- per-applicant rollups (mean, min, max, sum, sample variance) of every history table;
- hand-made bureau and card features;
- recent-history features (latest previous application, last-n means) and the instalment payment
  profile: whole history, last k instalments and least-squares trends.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import rowwise
from tallyframe.functions.columns import flag, safe_ratio, sentinels_to_null, weighted_sum
from tallyframe.functions.moments import grouped, stat, stat_sql
from tallyframe.operators.aggregate import count_and_size, exact_quantiles_many, peak_ratio_mean, rollup
from tallyframe.operators.history import last_n_means, rank_recent
from tallyframe.operators.joins import GroupRecipe, group_deviations, group_stats
from tallyframe.operators.recent import recent_statistics
from tallyframe.sources.tables import read_credit_table, stack_splits

KEY = "SK_ID_CURR"
SPLITS = ("train", "test")

# History tables whose rows name an earlier loan.
LOAN_TABLES = ("credit_card_balance", "pos_cash_balance", "installments_payments")

# Placeholders that stand for missing values in the application tables.
APPLICATION_SENTINELS = {"DAYS_EMPLOYED": 365243, "ORGANIZATION_TYPE": "XNA"}

# Ratio features: name -> (numerator, denominator, offset added to the denominator).
APPLICATION_RATIOS = {
    "annuity_income_percentage": ("AMT_ANNUITY", "AMT_INCOME_TOTAL", 0),
    "car_to_birth_ratio": ("OWN_CAR_AGE", "DAYS_BIRTH", 0),
    "car_to_employ_ratio": ("OWN_CAR_AGE", "DAYS_EMPLOYED", 0),
    "children_ratio": ("CNT_CHILDREN", "CNT_FAM_MEMBERS", 0),
    "credit_to_annuity_ratio": ("AMT_CREDIT", "AMT_ANNUITY", 0),
    "credit_to_goods_ratio": ("AMT_CREDIT", "AMT_GOODS_PRICE", 0),
    "credit_to_income_ratio": ("AMT_CREDIT", "AMT_INCOME_TOTAL", 0),
    "days_employed_percentage": ("DAYS_EMPLOYED", "DAYS_BIRTH", 0),
    "income_credit_percentage": ("AMT_INCOME_TOTAL", "AMT_CREDIT", 0),
    "income_per_child": ("AMT_INCOME_TOTAL", "CNT_CHILDREN", 1),
    "income_per_person": ("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS", 0),
    "payment_rate": ("AMT_ANNUITY", "AMT_CREDIT", 0),
    "phone_to_birth_ratio": ("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", 0),
    "phone_to_employ_ratio": ("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED", 0),
}

# Weights of the three external scores in external_sources_weighted.
EXTERNAL_WEIGHTS = {"EXT_SOURCE_1": 2, "EXT_SOURCE_2": 3, "EXT_SOURCE_3": 4}
EXTERNAL_SOURCES = tuple(EXTERNAL_WEIGHTS)

# Group statistics of application columns: (group keys, [(column, statistic), ...]).
APPLICATION_GROUP_RECIPES = (
    GroupRecipe(("CODE_GENDER", "NAME_EDUCATION_TYPE"), (
        ("AMT_ANNUITY", "max"), ("AMT_CREDIT", "max"), ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"),
        ("OWN_CAR_AGE", "max"), ("OWN_CAR_AGE", "sum"))),
    GroupRecipe(("CODE_GENDER", "ORGANIZATION_TYPE"), (
        ("AMT_ANNUITY", "mean"), ("AMT_INCOME_TOTAL", "mean"), ("DAYS_REGISTRATION", "mean"), ("EXT_SOURCE_1", "mean"))),
    GroupRecipe(("CODE_GENDER", "REG_CITY_NOT_WORK_CITY"), (
        ("AMT_ANNUITY", "mean"), ("CNT_CHILDREN", "mean"), ("DAYS_ID_PUBLISH", "mean"))),
    GroupRecipe(("CODE_GENDER", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"), (
        ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"))),
    GroupRecipe(("NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"), (
        ("AMT_CREDIT", "mean"), ("AMT_REQ_CREDIT_BUREAU_YEAR", "mean"), ("APARTMENTS_AVG", "mean"),
        ("BASEMENTAREA_AVG", "mean"), ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"), ("EXT_SOURCE_3", "mean"),
        ("NONLIVINGAREA_AVG", "mean"), ("OWN_CAR_AGE", "mean"), ("YEARS_BUILD_AVG", "mean"))),
    GroupRecipe(("NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"), (
        ("ELEVATORS_AVG", "mean"), ("EXT_SOURCE_1", "mean"))),
    GroupRecipe(("OCCUPATION_TYPE",), (
        ("AMT_ANNUITY", "mean"), ("CNT_CHILDREN", "mean"), ("CNT_FAM_MEMBERS", "mean"), ("DAYS_BIRTH", "mean"),
        ("DAYS_EMPLOYED", "mean"), ("DAYS_ID_PUBLISH", "mean"), ("DAYS_REGISTRATION", "mean"),
        ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"), ("EXT_SOURCE_3", "mean"))),
)

# Columns rolled up per applicant (mean, min, max, sum, var) and the prefix of their names.
BUREAU_ROLLUP = ("bureau_", (
    "AMT_ANNUITY", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
    "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT", "DAYS_CREDIT_ENDDATE",
    "DAYS_CREDIT_UPDATE"))
CREDIT_CARD_ROLLUP = ("cc_", (
    "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT",
    "AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_POS_CURRENT", "AMT_PAYMENT_CURRENT", "CNT_DRAWINGS_ATM_CURRENT",
    "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "MONTHS_BALANCE", "SK_DPD",
    "SK_DPD_DEF"))
INSTALLMENTS_ROLLUP = ("inst_", (
    "AMT_INSTALMENT", "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT", "NUM_INSTALMENT_NUMBER",
    "NUM_INSTALMENT_VERSION"))
POS_CASH_ROLLUP = ("pos_", ("MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"))
PREVIOUS_ROLLUP = ("prev_", (
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE", "CNT_PAYMENT",
    "DAYS_DECISION", "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT"))

# Recent previous applications: window sizes and (source column, name stem) pairs.
RECENT_APPLICATION_COUNTS = (1, 3, 5)
RECENT_APPLICATION_COLUMNS = (
    ("CNT_PAYMENT", "term_of_last_{n}_credits_mean"),
    ("DAYS_DECISION", "days_decision_about_last_{n}_credits_mean"),
    ("DAYS_FIRST_DRAWING", "days_first_drawing_last_{n}_credits_mean"),
)

# Instalment payment profile: statistics, last-k window sizes and trend window sizes.
PROFILE_STATS = ("sum", "mean", "max", "min", "std", "median", "skew", "kurt", "iqr")
LAST_K_PERIODS = (1, 5, 10, 20, 50, 100)
TREND_PERIODS = (10, 50, 100, 500)
PAYMENT_MEASURES = ("NUM_INSTALMENT_VERSION", "instalment_paid_late_in_days", "instalment_paid_over_amount")
PAYMENT_FLAGS = ("instalment_paid_late", "instalment_paid_over")
TREND_MEASURES = ("instalment_paid_late_in_days", "instalment_paid_over_amount")

# Newest instalment first: due day, then the remaining columns as tie-breakers, all descending.
INSTALMENT_ORDER = (
    "DAYS_INSTALMENT", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "NUM_INSTALMENT_VERSION", "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT", "AMT_PAYMENT",
)


# ---------------------------------------------------------------------------------------------
# Inputs


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both application splits stacked with `split` ('train'/'test'); test rows have TARGET NULL."""
    return stack_splits(
        {"train": read_credit_table(spark, data_dir, "application_train"),
         "test": read_credit_table(spark, data_dir, "application_test")}
    )


def history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_credit_table(spark, data_dir, name)


# ---------------------------------------------------------------------------------------------
# Application features


def application_row_columns(df: DataFrame) -> DataFrame:
    """Placeholders to NULL, then ratio, weighted-score and external-score row statistics columns."""
    cleaned = sentinels_to_null(df, APPLICATION_SENTINELS).withColumn(
        "DAYS_EMPLOYED", F.col("DAYS_EMPLOYED").cast("double")
    )
    ext = rowwise.cells(list(EXTERNAL_SOURCES))
    cols: dict[str, Column] = {name: safe_ratio(n, d, o) for name, (n, d, o) in APPLICATION_RATIOS.items()}
    cols["external_sources_weighted"] = weighted_sum(EXTERNAL_WEIGHTS)
    cols["external_sources_min"] = rowwise.array_min(ext)
    cols["external_sources_max"] = rowwise.array_max(ext)
    cols["external_sources_sum"] = rowwise.array_sum(ext)
    cols["external_sources_mean"] = rowwise.array_mean(ext)
    cols["external_sources_nanmedian"] = rowwise.array_median(ext)
    return cleaned.withColumns(cols)


ROW_FEATURE_NAMES = tuple(APPLICATION_RATIOS) + (
    "external_sources_weighted", "external_sources_min", "external_sources_max", "external_sources_sum",
    "external_sources_mean", "external_sources_nanmedian",
)


def application_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-applicant row features for both splits."""
    feats = application_row_columns(applications(spark, data_dir))
    return feats.select(KEY, "split", "DAYS_EMPLOYED", "ORGANIZATION_TYPE", *ROW_FEATURE_NAMES)


def application_group_columns(apps: DataFrame) -> DataFrame:
    """The group statistics of every recipe, computed within each split, joined back onto each row."""
    return group_stats(apps, APPLICATION_GROUP_RECIPES, within=["split"])


def group_stat_names() -> list[str]:
    return [n for r in APPLICATION_GROUP_RECIPES for n in r.names()]


def application_deviation_columns(df: DataFrame) -> DataFrame:
    """Deviation of each row from its group statistics, plus two age and tenure flags.

    `long_employment` is DAYS_EMPLOYED > -2000 and `retirement_age` is DAYS_BIRTH > -14000; with
    negative day offsets they mark short tenure and younger applicants despite their names.
    """
    dev = group_deviations(df, APPLICATION_GROUP_RECIPES)
    return dev.withColumns({
        "long_employment": flag(F.col("DAYS_EMPLOYED") > -2000),
        "retirement_age": flag(F.col("DAYS_BIRTH") > -14000),
    })


# ---------------------------------------------------------------------------------------------
# History rollups and hand-made features


def rollup_of(df: DataFrame, spec: tuple[str, tuple[str, ...]], extra=()) -> DataFrame:
    prefix, columns = spec
    return rollup(df, [KEY], columns, prefix=prefix, extra=extra)


def bureau_rollup_table(bureau: DataFrame) -> DataFrame:
    return rollup_of(bureau, BUREAU_ROLLUP, count_and_size("CREDIT_TYPE", "bureau_"))


def bureau_feature_table(bureau: DataFrame) -> DataFrame:
    """Eleven hand-made features per applicant; `average_creditdays_prolonged` is a sum."""
    agg = bureau.groupBy(KEY).agg(
        F.count("DAYS_CREDIT").alias("n_loans"),
        F.count_distinct("CREDIT_TYPE").alias("n_types"),
        F.avg(flag(~F.col("CREDIT_ACTIVE").eqNullSafe("Closed")).cast("double")).alias("active"),
        stat("AMT_CREDIT_SUM_DEBT", "sum").alias("debt"),
        stat("AMT_CREDIT_SUM", "sum").alias("credit"),
        stat("AMT_CREDIT_SUM_OVERDUE", "sum").alias("overdue"),
        stat("CNT_CREDIT_PROLONG", "sum").alias("prolonged"),
        F.avg(flag(F.col("DAYS_CREDIT_ENDDATE") > 0).cast("double")).alias("enddate"),
    )
    p = "bureau_"
    return agg.select(
        KEY,
        F.col("n_loans").cast("long").alias(f"{p}number_of_past_loans"),
        F.col("n_types").cast("long").alias(f"{p}number_of_loan_types"),
        safe_ratio("n_loans", "n_types").alias(f"{p}average_of_past_loans_per_type"),
        F.col("active").alias(f"{p}credit_active_binary"),
        F.col("debt").alias(f"{p}total_customer_debt"),
        F.col("credit").alias(f"{p}total_customer_credit"),
        safe_ratio("debt", "credit").alias(f"{p}debt_credit_ratio"),
        F.col("overdue").alias(f"{p}total_customer_overdue"),
        safe_ratio("overdue", "debt").alias(f"{p}overdue_debt_ratio"),
        F.col("prolonged").alias(f"{p}average_creditdays_prolonged"),
        F.col("enddate").alias(f"{p}credit_enddate_percentage"),
    )


def credit_card_feature_table(card: DataFrame) -> DataFrame:
    """Loan count, matured instalments (per-loan maximum, summed), peak limit use, arrears, cash share."""
    per_loan = card.groupBy(KEY, "SK_ID_PREV").agg(F.max("CNT_INSTALMENT_MATURE_CUM").alias("_mature"))
    loans = per_loan.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_loans"), F.coalesce(F.sum("_mature"), F.lit(0.0)).alias("_inst")
    )
    loading = peak_ratio_mean(card, [KEY], ["SK_ID_PREV", "AMT_CREDIT_LIMIT_ACTUAL"], "AMT_BALANCE",
                              "AMT_CREDIT_LIMIT_ACTUAL", "_loading")
    rows = card.groupBy(KEY).agg(
        F.avg(F.col("SK_DPD").cast("double")).alias("_dpd"),
        stat("AMT_DRAWINGS_ATM_CURRENT", "sum").alias("_atm"),
        stat("AMT_DRAWINGS_CURRENT", "sum").alias("_total"),
    )
    p = "credit_card_"
    return loans.join(loading, KEY).join(rows, KEY).select(
        KEY,
        F.col("_loans").cast("long").alias(f"{p}number_of_loans"),
        F.col("_inst").cast("double").alias(f"{p}total_instalments"),
        safe_ratio("_inst", "_loans").alias(f"{p}installments_per_loan"),
        F.col("_loading").alias(f"{p}avg_loading_of_credit_limit"),
        F.col("_dpd").alias(f"{p}average_of_days_past_due"),
        F.col("_atm").alias(f"{p}drawings_atm"),
        F.col("_total").alias(f"{p}drawings_total"),
        safe_ratio("_atm", "_total").alias(f"{p}cash_card_ratio"),
    )


def previous_recent_table(prev: DataFrame) -> DataFrame:
    """Distinct previous applications, latest status flags and means over the latest 1, 3 and 5."""
    newest = [F.col("DAYS_DECISION").desc_nulls_last(), F.col("SK_ID_PREV").desc_nulls_last()]
    kmax = max(RECENT_APPLICATION_COUNTS)
    recent = rank_recent(prev, [KEY], newest, kmax, "_rank")
    p = "previous_application_"
    means = last_n_means(
        "_rank", [c for c, _ in RECENT_APPLICATION_COLUMNS], RECENT_APPLICATION_COUNTS,
        lambda n, c: p + dict(RECENT_APPLICATION_COLUMNS)[c].format(n=n),
    )
    latest_is = "max(CASE WHEN _rank = 1 THEN CAST(coalesce(NAME_CONTRACT_STATUS = '{}', false) AS INT) END)"
    latest = grouped(recent, [KEY], [
        f"{latest_is.format('Approved')} AS {p}prev_was_approved",
        f"{latest_is.format('Refused')} AS {p}prev_was_refused",
        *means,
    ])
    counts = prev.groupBy(KEY).agg(F.count_distinct("SK_ID_PREV").cast("long").alias(f"{p}number_of_prev_application"))
    ordered = [f"{p}number_of_prev_application", f"{p}prev_was_approved", f"{p}prev_was_refused"] + [
        p + stem.format(n=n) for n in RECENT_APPLICATION_COUNTS for _, stem in RECENT_APPLICATION_COLUMNS
    ]
    return counts.join(latest, KEY).select(KEY, *ordered)


# ---------------------------------------------------------------------------------------------
# Instalment payment behaviour


def payment_gaps(inst: DataFrame) -> DataFrame:
    """Per row: days late, amount overpaid, and their positive flags (a NULL gap gives 0)."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    over = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    return inst.withColumns({
        "instalment_paid_late_in_days": late,
        "instalment_paid_late": flag(late > 0),
        "instalment_paid_over_amount": over,
        "instalment_paid_over": flag(over > 0),
    })


def newest_instalment_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in INSTALMENT_ORDER]


def installments_profile_table(inst: DataFrame) -> DataFrame:
    """Whole-history profile per applicant: nine statistics of three measures, flag sums and rates.

    Median and interquartile range are exact, computed from distinct-value histograms so that an
    applicant with a very large history is never buffered in one task.
    """
    gaps = payment_gaps(inst)
    simple = [s for s in PROFILE_STATS if s not in ("median", "iqr")]
    aggs = []
    for c in PAYMENT_MEASURES:
        aggs += [f"{stat_sql(c, s)} AS {c}_{s}" for s in simple]
        aggs.append(f"count({c}) = count(1) AS _{c}_complete")
    for c in PAYMENT_FLAGS:
        aggs += [f"{stat_sql(c, 'sum')} AS {c}_sum", f"{stat_sql(c, 'mean')} AS {c}_mean"]
    base = grouped(gaps, [KEY], aggs)
    quartiles = exact_quantiles_many(gaps, [KEY], PAYMENT_MEASURES, [0.25, 0.5, 0.75], lambda c, p: f"_{c}_q{int(p * 100)}")
    out = base.join(quartiles, KEY, "left").withColumns({
        **{f"{c}_median": F.col(f"_{c}_q50") for c in PAYMENT_MEASURES},
        **{f"{c}_iqr": F.when(F.col(f"_{c}_complete"), F.col(f"_{c}_q75") - F.col(f"_{c}_q25")) for c in PAYMENT_MEASURES},
    })
    ordered = [f"{c}_{s}" for c in PAYMENT_MEASURES for s in PROFILE_STATS] + [
        f"{c}_{s}" for c in PAYMENT_FLAGS for s in ("sum", "mean")
    ]
    return out.select(KEY, *[F.col(n).cast("double").alias(n) for n in ordered])


def last_k_profile() -> dict[str, tuple[str, str, int]]:
    """Statistic, column and window length of each column of the last-k profile.

    Skewness here is the population form and, like kurtosis and IQR, is NULL if any value in the
    window is missing.
    """
    wanted = {}
    for k in LAST_K_PERIODS:
        for c in PAYMENT_MEASURES:
            wanted |= {f"last_{k}_{c}_{s}": ("skew_pop" if s == "skew" else s, c, k) for s in PROFILE_STATS}
        for c in PAYMENT_FLAGS:
            wanted |= {f"last_{k}_{c}_{s}": (s, c, k) for s in ("count", "mean")}
    return wanted


def trends() -> dict[str, tuple[str, str, int]]:
    return {f"{k}_period_trend_{c}": ("slope", c, k) for k in TREND_PERIODS for c in TREND_MEASURES}


def ranked_instalments(inst: DataFrame, k: int) -> DataFrame:
    """Instalment rows with their gaps, ranked newest first per applicant; only ranks <= k are kept,
    and each map task ships at most k rows per applicant."""
    return rank_recent(payment_gaps(inst), [KEY], newest_instalment_first(), k, "_rank")


def installments_last_k_table(inst: DataFrame) -> DataFrame:
    """Profiles over the last 1, 5, 10, 20, 50 and 100 instalments (newest first)."""
    return recent_statistics(ranked_instalments(inst, max(LAST_K_PERIODS)), KEY, "_rank", last_k_profile())


def installments_trend_table(inst: DataFrame) -> DataFrame:
    """Least-squares slope of days late and amount overpaid over the newest 10, 50, 100, 500 rows."""
    return recent_statistics(ranked_instalments(inst, max(TREND_PERIODS)), KEY, "_rank", trends())


def installments_recent_table(inst: DataFrame) -> DataFrame:
    """Last-k profiles and trends from one shared newest-first ranking and one aggregation."""
    k = max(max(LAST_K_PERIODS), max(TREND_PERIODS))
    return recent_statistics(ranked_instalments(inst, k), KEY, "_rank", last_k_profile() | trends())


def latest_instalments(inst: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_recent(inst, [KEY], newest_instalment_first(), k, "rank")
    return ranked.select(
        KEY, F.col("rank").cast("int"), "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
        "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
    )


def approx_payment_quantiles(inst: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate quartiles of days late per applicant from mergeable quantile sketches."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    q = F.percentile_approx(late, [0.25, 0.5, 0.75], accuracy)
    agg = inst.groupBy(KEY).agg(F.count(late).alias("n"), q.alias("_q"))
    return agg.select(
        KEY, F.col("n").cast("long"),
        F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
    )


def loan_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct SK_ID_PREV per applicant over several tables, counted exactly.

    Repeated pairs are dropped within each task before the shuffle, which spreads an applicant's loans
    over all tasks.
    """
    pairs = None
    for df in tables.values():
        part = df.select(KEY, "SK_ID_PREV")
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.distinct().groupBy(KEY).agg(F.count("SK_ID_PREV").alias("loans"))


def history_integrity(applicants: DataFrame, loans: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per history table and key: rows, rows and distinct values without a parent, and conflicting rows.

    `applicants` and `loans` are the parents of SK_ID_CURR and SK_ID_PREV. A row conflicts if its loan is
    known but only under other applicants. Rows are counted per key before they are joined.
    """
    known = {KEY: applicants.select(KEY).distinct(), "SK_ID_PREV": loans.select("SK_ID_PREV").distinct()}
    owners = loans.select("SK_ID_PREV", KEY).distinct().withColumn("_owned", F.lit(True))
    reports = None
    for name, df in tables.items():
        for key in [KEY, "SK_ID_PREV"] if name in LOAN_TABLES else [KEY]:
            counted = df.groupBy(*{key: 0, KEY: 0}).agg(F.count(F.lit(1)).alias("_n"))
            counted = counted.join(known[key].withColumn("_known", F.lit(True)), key, "left")
            orphan, conflicts = F.col("_known").isNull(), F.lit(None)
            if key != KEY:
                counted = counted.join(owners, [key, KEY], "left")
                conflicts = F.coalesce(F.sum(F.when(~orphan & F.col("_owned").isNull(), F.col("_n"))), F.lit(0))
            report = counted.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
                F.count_distinct(F.when(orphan, F.col(key))).alias("orphan_keys"),
                conflicts.cast("long").alias("conflicting_rows"),
            ).select(F.lit(name).alias("table"), F.lit(key).alias("key"), "*")
            reports = report if reports is None else reports.unionByName(report)
    return reports


# ---------------------------------------------------------------------------------------------
# Feature tables per applicant, assembled


def round0_feature_tables(spark: SparkSession, data_dir: str, hist: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The per-applicant history feature tables of round 0, in join order."""
    h = hist if hist is not None else {n: history(spark, data_dir, n) for n in (
        "bureau", "credit_card_balance", "installments_payments", "pos_cash_balance", "previous_application")}
    return {
        "bureau_features": bureau_feature_table(h["bureau"]),
        "bureau_rollup": bureau_rollup_table(h["bureau"]),
        "credit_card_features": credit_card_feature_table(h["credit_card_balance"]),
        "credit_card_rollup": rollup_of(h["credit_card_balance"], CREDIT_CARD_ROLLUP),
        "installments_rollup": rollup_of(h["installments_payments"], INSTALLMENTS_ROLLUP),
        "pos_cash_rollup": rollup_of(h["pos_cash_balance"], POS_CASH_ROLLUP),
        "previous_application_rollup": rollup_of(h["previous_application"], PREVIOUS_ROLLUP),
    }


def round1_feature_tables(spark: SparkSession, data_dir: str, hist: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    h = hist if hist is not None else {n: history(spark, data_dir, n) for n in ("previous_application", "installments_payments")}
    return {
        "previous_application_recent": previous_recent_table(h["previous_application"]),
        "installments_history_profile": installments_profile_table(h["installments_payments"]),
        "installments_last_k_profile_and_trend": installments_recent_table(h["installments_payments"]),
    }


def unique_or_fail(df: DataFrame, keys: list[str], side: str | Column) -> DataFrame:
    """Pass rows through, failing the job if any key repeats (checked inside the plan).

    The count runs as a window over the key; on an aggregate's output, which is already
    partitioned by that key, it adds no shuffle, and the following join reuses the partitioning.
    """
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    msg = F.concat(F.lit("one-to-one join refused: side "), F.lit(side) if isinstance(side, str) else side, F.lit(" repeats key "), F.concat_ws(",", *[F.col(k).cast("string") for k in keys]))
    return df.withColumn("_n", n).where(F.when(F.col("_n") > 1, F.raise_error(msg)).otherwise(F.lit(True))).drop("_n")


def attach_features(left: DataFrame, tables: Mapping[str, DataFrame], check: bool = True) -> DataFrame:
    """Left-join each feature table on SK_ID_CURR, each after a one-to-one check of both sides."""
    out = left
    if check:
        out = unique_or_fail(out, [KEY, "split"], F.col("split"))
    for name, t in tables.items():
        right = unique_or_fail(t, [KEY], name) if check else t
        out = out.join(right, KEY, "left")
    return out


def round0_features(spark: SparkSession, data_dir: str, apps: DataFrame | None = None,
                    hist: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Round-0 table: application columns, row features, group statistics and five history rollups."""
    base = apps if apps is not None else applications(spark, data_dir)
    app = application_group_columns(application_row_columns(base))
    return attach_features(app, round0_feature_tables(spark, data_dir, hist))


def round1_features(round0: DataFrame, spark: SparkSession, data_dir: str,
                    hist: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Round-1 table: round 0 plus deviations, recent applications and the instalment profile."""
    return attach_features(application_deviation_columns(round0), round1_feature_tables(spark, data_dir, hist))
