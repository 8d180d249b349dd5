"""Monthly loan transitions between arrears states: roll rates and Markov chain projections."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.arrears import (
    CLOSED,
    CURRENT,
    LATE9,
    LATE31,
    ARREARS_STATES,
    severity,
    state_name,
)
from lendmart.functions.money import safe_divide
from lendmart.functions.periods import month_to_period, period_to_month
from lendmart.operators.ordering import window_by
from lendmart.plans.loans import filter_valid_key_balances
from lendmart.schemas import LOAN_KEY
from lendmart.sources.ledger import Ledger


def loan_states(ledger: Ledger) -> DataFrame:
    """Return one row per loan and ``month`` with its worst ``state``, holder and ``next_state``.

    ``next_state`` is null if the loan has no row in the following calendar month. Duplicates are
    aggregated first, so each window partition has at most one row per month.
    """
    loan_window = window_by(LOAN_KEY).orderBy("month")
    has_next_month = F.lead("month").over(loan_window) == F.col("month") + 1
    return (
        filter_valid_key_balances(ledger.table("balances"))
        .dropna(subset=["balance"])
        .groupBy(*LOAN_KEY, period_to_month("period").alias("month"))
        .agg(
            F.max(severity()).alias("state"),
            F.max("assignment_id").alias("assignment_id"),
        )
        .withColumn(
            "next_state", F.when(has_next_month, F.lead("state").over(loan_window))
        )
    )


def compute_roll_rates(ledger: Ledger) -> DataFrame:
    """Return the loan count and roll rate of each state transition per period."""
    from_state_total = F.sum("loan_count").over(Window.partitionBy("month", "state"))
    return (
        loan_states(ledger)
        .dropna(subset=["next_state"])
        .groupBy((F.col("month") + 1).alias("month"), "state", "next_state")
        .agg(F.count("*").alias("loan_count"))
        .select(
            month_to_period("month").alias("period"),
            state_name("state").alias("from_state"),
            state_name("next_state").alias("to_state"),
            "loan_count",
            safe_divide("loan_count", from_state_total).alias("roll_rate"),
        )
    )


def compute_transition_matrix(ledger: Ledger) -> np.ndarray:
    """Estimate monthly transition probabilities (row state to column state) across all periods.

    The closed state and any state with no observed outgoing transitions are treated as absorbing.
    """
    counts = np.zeros((len(ARREARS_STATES), len(ARREARS_STATES)))
    transitions_df = (
        loan_states(ledger)
        .dropna(subset=["next_state"])
        .where(F.col("state") != CLOSED)
    )
    for state, next_state, loan_count in (
        transitions_df.groupBy("state", "next_state").count().collect()
    ):
        counts[state, next_state] = loan_count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def arrears_projection(ledger: Ledger, period: str, num_months: int = 12) -> DataFrame:
    """Project each holder's expected loan count per state for ``num_months`` months after ``period``.

    Powers of the 4x4 transition matrix are embedded in the query plan as literals, so all months
    are computed in a single pass over the holders.
    """
    matrix_powers = itertools.accumulate(
        [compute_transition_matrix(ledger)] * num_months, np.matmul
    )
    probabilities = F.array(*[F.lit(matrix.ravel()) for matrix in matrix_powers])
    state_ids = range(len(ARREARS_STATES))
    expected_counts = [
        sum(
            F.col(ARREARS_STATES[src])
            * F.col("chance")[src * len(ARREARS_STATES) + dst]
            for src in state_ids
        ).alias(f"{ARREARS_STATES[dst]}_loans")
        for dst in (CURRENT, LATE9, LATE31, CLOSED)
    ]
    return (
        loan_states(ledger.in_periods([period]))
        .groupBy("assignment_id")
        .agg(
            *[
                F.count_if(F.col("state") == src).alias(ARREARS_STATES[src])
                for src in state_ids
            ]
        )
        .select("*", F.posexplode(probabilities).alias("step", "chance"))
        .select(
            "assignment_id", (F.col("step") + 1).alias("months_ahead"), *expected_counts
        )
    )
