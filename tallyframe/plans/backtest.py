"""What was known about an applicant before each earlier decision, and how that loan was paid afterwards.

To try a default model on past decisions, its inputs must stop at the decision day. History is first
summed per applicant and day, so an applicant with a very long history has no more rows than days; each
decision then takes the running totals of the days before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, LOAN, DAY = "SK_ID_CURR", "SK_ID_PREV", "_day"
TOTALS = ("earlier_applications", "earlier_refused", "bureau_loans", "_closed", "bureau_credit", "instalments_due")


def _events(df: DataFrame, day: Column, **values: Column) -> DataFrame:
    """(applicant, day, totals..., _late): what each row adds to later decisions."""
    found = [values.get(c, F.lit(0)).cast("double" if c == "bureau_credit" else "long").alias(c) for c in TOTALS]
    late = values.get("_late", F.lit(None)).cast("double").alias("_late")
    return df.select(KEY, day.cast("double").alias(DAY), *found, late).where(F.col(DAY).isNotNull())


def history_before(loans: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """(applicant, decision day, running totals of all days before, _late): one row per day with a decision.

    `_late` is the most days late among instalments that were due and paid before that day.
    """
    one, due, paid = F.lit(1), F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    ended = F.when(F.col("DAYS_ENDDATE_FACT").isNotNull(), F.greatest("DAYS_CREDIT", "DAYS_ENDDATE_FACT"))
    events = [
        _events(loans, F.col("DAYS_DECISION"), earlier_applications=one, earlier_refused=F.col("NAME_CONTRACT_STATUS").eqNullSafe("Refused")),
        _events(bureau, F.col("DAYS_CREDIT"), bureau_loans=one, bureau_credit=F.coalesce("AMT_CREDIT_SUM", F.lit(0.0))),
        _events(bureau.where("DAYS_CREDIT IS NOT NULL"), ended, _closed=one),
        _events(payments, due, instalments_due=one),
        _events(payments.where(due.isNotNull() & paid.isNotNull()), F.greatest(due, paid), _late=paid - due),
    ]
    per_day = reduce(DataFrame.unionByName, events).groupBy(KEY, DAY).agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("_late").alias("_late"))
    before = Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    running = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in TOTALS]
    return per_day.select(KEY, DAY, *running, F.max("_late").over(before).alias("_late"), (F.col("earlier_applications") > 0).alias("_decision")).where("_decision").drop("_decision")


def oldest_unpaid(decisions: DataFrame, payments: DataFrame) -> DataFrame:
    """(applicant, decision day, _unpaid): the first due day among instalments that were due before the
    decision and paid on that day or later."""
    late = payments.where("DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT")
    # For each day of payment, the longest wait covers all others.
    waits = late.groupBy(KEY, F.col("DAYS_ENTRY_PAYMENT").alias("_paid")).agg(F.min("DAYS_INSTALMENT").alias("_due"))
    open_then = (F.col("_due") < F.col(DAY)) & (F.col("_paid") >= F.col(DAY))
    return decisions.join(waits, KEY).where(open_then).groupBy(KEY, DAY).agg(F.min("_due").alias("_unpaid"))


def days_late_after(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """(loan, decision day, outcome_days_late): the most days late among the loan's instalments due from
    its decision on."""
    late = F.max(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).alias("_late")
    per_day = payments.groupBy(LOAN, "DAYS_INSTALMENT").agg(late)
    decided = loans.select(LOAN, F.col("DAYS_DECISION").cast("double").alias(DAY)).distinct()
    met = decided.join(per_day, LOAN).where(F.col("DAYS_INSTALMENT") >= F.col(DAY))
    return met.groupBy(LOAN, DAY).agg(F.max("_late").alias("outcome_days_late"))


def backtest_features(loans: DataFrame, bureau: DataFrame, payments: DataFrame) -> DataFrame:
    """One row for each row of `loans`: counts and sums of the applicant's history before the decision
    day, the most days late until then, and the most days late of this loan afterwards.

    A payment made after the decision counts as late only up to that day. Rows without a day count for
    no decision, and a decision without a day has no history.
    """
    known = history_before(loans, bureau, payments)
    known = known.join(oldest_unpaid(known.select(KEY, DAY), payments), [KEY, DAY], "left")
    rows = loans.select(LOAN, KEY, "DAYS_DECISION", F.col("DAYS_DECISION").cast("double").alias(DAY))
    found = rows.join(known, [KEY, DAY], "left").join(days_late_after(loans, payments), [LOAN, DAY], "left")

    def total(c: str, kind: str = "long") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(kind)

    return found.select(
        LOAN,
        KEY,
        "DAYS_DECISION",
        *[total(c).alias(c) for c in ("earlier_applications", "earlier_refused", "bureau_loans")],
        (total("bureau_loans") - total("_closed")).alias("bureau_open"),
        total("bureau_credit", "double").alias("bureau_credit"),
        total("instalments_due").alias("instalments_due"),
        F.greatest("_late", F.col(DAY) - F.col("_unpaid")).alias("max_days_late"),
        "outcome_days_late",
    )
