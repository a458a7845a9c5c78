"""Incremental refresh of the round-0 feature table when new history rows arrive.

Only applicants named by the new rows are touched; every other row of the existing table is carried
over unchanged. Application-derived columns (row features and group statistics) do not depend on
history, so they are kept from the existing rows and only the history feature columns are rebuilt.

Rollup columns come from states (see `operators.states`) that are kept beside the feature table: the
new rows' own states are merged into them, and the rows before are not read again. Features that no
small state can carry on, such as numbers of distinct loan types, are computed from all rows of the
touched applicants.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import small_table
from tallyframe.operators.states import merge_states, rollup_from_state, rollup_state
from tallyframe.plans import credit as C

# The rollups of round 0: history table, prefix and columns, and columns of which values are counted.
ROLLUPS = {
    "bureau_rollup": ("bureau", C.BUREAU_ROLLUP, ("CREDIT_TYPE",)),
    "credit_card_rollup": ("credit_card_balance", C.CREDIT_CARD_ROLLUP, ()),
    "installments_rollup": ("installments_payments", C.INSTALLMENTS_ROLLUP, ()),
    "pos_cash_rollup": ("pos_cash_balance", C.POS_CASH_ROLLUP, ()),
    "previous_application_rollup": ("previous_application", C.PREVIOUS_ROLLUP, ()),
}


def rollup_states(rows: Mapping[str, DataFrame], before: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The state of each rollup after these history rows, continuing the states `before` them."""
    states = {name: rollup_state(rows[table], [C.KEY], columns, counted) for name, (table, (_, columns), counted) in ROLLUPS.items()}
    return {n: merge_states(before[n], s, [C.KEY]) for n, s in states.items()} if before else states


def _rollup(name: str, state: DataFrame) -> DataFrame:
    _, (prefix, columns), counted = ROLLUPS[name]
    found = rollup_from_state(state, [C.KEY], columns, prefix)
    if not counted:
        return found
    counts = [F.col(c).alias(f"{prefix}count_{c}") for c in counted]
    return found.join(state.select(C.KEY, *counts, F.col("_size").alias(f"{prefix}size")), C.KEY)


def touched_applicants(new_rows: Mapping[str, DataFrame]) -> DataFrame:
    keys = None
    for df in new_rows.values():
        part = df.select(C.KEY)
        keys = part if keys is None else keys.unionByName(part)
    return keys.where(F.col(C.KEY).isNotNull()).distinct()


def upsert_round0(
    existing: DataFrame,
    states: Mapping[str, DataFrame],
    new_rows: Mapping[str, DataFrame],
    bureau: DataFrame,
    credit_card_balance: DataFrame,
) -> DataFrame:
    """The existing table with the touched applicants' history features brought up to date.

    `states` are those after `new_rows` (from `rollup_states`), which decide which applicants are
    touched. `bureau` and `credit_card_balance` hold all rows, earlier and new ones. The result has the
    same columns as `existing` and one row per (SK_ID_CURR, split).
    """
    touched = small_table(touched_applicants(new_rows))
    tables = {
        # Aggregated before the join: one applicant may hold a large share of the history rows.
        "bureau_features": C.bureau_feature_table(bureau).join(touched, C.KEY, "left_semi"),
        "credit_card_features": C.credit_card_feature_table(credit_card_balance).join(touched, C.KEY, "left_semi"),
        **{n: _rollup(n, s.join(touched, C.KEY, "left_semi")) for n, s in states.items()},
    }
    history_cols = {c for t in tables.values() for c in t.columns if c != C.KEY}
    base = existing.join(touched, C.KEY, "left_semi").select(*[c for c in existing.columns if c not in history_cols])
    recomputed = C.attach_features(base, tables).select(*existing.columns)
    kept = existing.join(touched, C.KEY, "left_anti")
    return kept.unionByName(recomputed)
