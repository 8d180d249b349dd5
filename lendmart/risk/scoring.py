"""Predict the probability that a current loan is in arrears one month later.

The model is a logistic regression on loan size and target encodings of the loan's holder and product.
All three features are finely binned, so Spark aggregates the history to counts per bin combination in
one pass. The iterative fit runs on those counts, regardless of the number of loans, holders and products.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.arrears import CURRENT, LATE9
from lendmart.functions.periods import month_number
from lendmart.operators.joins import join_dimension
from lendmart.risk.transitions import loan_states
from lendmart.schemas import LOAN_KEY
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger

log = logging.getLogger(__name__)

# Pseudo-count added to both observed and expected late loans to smooth the target encoding.
_PRIOR_LATE_LOANS = 4
_L2_REG_PARAM = 1e-5


@dataclass(frozen=True)
class ScoreMetrics:
    """Evaluation metrics for scored loans with a known outcome. Undefined metrics are ``None``."""

    loans: int
    area_under_roc: float | None
    mean_risk: float | None
    late_share: float | None


def compute_risk_scores(ledger: Ledger, period: str) -> DataFrame:
    """Return the ``risk`` score and ``became_late`` outcome of each loan that is current in ``period``.

    Scores use only balances up to ``period``. The following month is held out for the logged
    metrics and for ``became_late``, which is null if the loan has no row in that month.
    """
    month = month_number(period)
    samples_df = materialise(_get_current_loans(ledger).where(F.col("month") <= month))
    label = F.when(F.col("month") < month, F.col("became_late").cast("int"))
    samples_df = history_df = samples_df.withColumn("label", label)

    late_count, labelled_count = samples_df.agg(
        F.count_if(F.col("label") == 1), F.count("label")
    ).first()
    base_rate = (late_count + 0.5) / (labelled_count + 1)
    for category_col, band_col in (
        ("assignment_id", "holder_band"),
        ("product_type", "product_band"),
    ):
        encoding_df = _target_encode(
            history_df, category_col, base_rate
        ).withColumnRenamed("band", band_col)
        samples_df = join_dimension(
            samples_df, encoding_df, [category_col, "month"], "left"
        ).fillna({band_col: 0.0})
    risk = (
        _fit_risk_model(samples_df.dropna(subset=["label"]))
        if 0 < late_count < labelled_count
        else F.lit(base_rate)
    )

    scores_df = samples_df.where(F.col("month") == month).select(
        *LOAN_KEY, risk.alias("risk"), "became_late"
    )
    scores_df = materialise(scores_df)
    log.info(
        "Risk scores of %s on the held-out month: %s",
        period,
        evaluate_scores(scores_df),
    )
    return scores_df


def evaluate_scores(scores_df: DataFrame) -> ScoreMetrics:
    """Compute ROC AUC and calibration metrics from a 10,001-bin histogram of risk scores."""
    histogram_df = (
        scores_df.dropna(subset=["became_late"])
        .groupBy(F.round("risk", 4))
        .agg(
            F.count_if("became_late"), F.count_if(~F.col("became_late")), F.sum("risk")
        )
    )
    positives = negatives = risk_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_risk_sum in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        risk_sum = risk_sum + bin_risk_sum
    loan_count = positives + negatives
    if not loan_count:
        return ScoreMetrics(0, None, None, None)
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ScoreMetrics(loan_count, auc, risk_sum / loan_count, positives / loan_count)


def _get_current_loans(ledger: Ledger) -> DataFrame:
    """Return one row per loan and month in which it is current, with its terms and next month's outcome."""
    size_band = F.round(F.log(F.max("amount")) * 4) / 4
    terms_df = (
        ledger.table("loans")
        .groupBy(*LOAN_KEY)
        .agg(F.max("product_type").alias("product_type"), size_band.alias("size_band"))
    )
    return (
        loan_states(ledger)
        .where(F.col("state") == CURRENT)
        .select(
            *LOAN_KEY,
            "month",
            "assignment_id",
            (F.col("next_state") >= LATE9).alias("became_late"),
        )
        .join(terms_df, LOAN_KEY, "left")
    )


def _target_encode(
    samples_df: DataFrame, category_col: str, base_rate: float
) -> DataFrame:
    """Target-encode ``category_col`` for each month, using only earlier months.

    ``band`` is the smoothed log ratio of observed to expected late loans, rounded to one decimal.
    """
    prior_months = (
        Window.partitionBy(category_col)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed = F.sum("late").over(prior_months) + _PRIOR_LATE_LOANS
    expected = F.sum("seen").over(prior_months) * base_rate + _PRIOR_LATE_LOANS
    counts_df = samples_df.groupBy(category_col, "month").agg(
        F.sum("label").alias("late"), F.count("label").alias("seen")
    )
    return counts_df.select(
        category_col, "month", F.round(F.log(observed / expected), 1).alias("band")
    )


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression."""
    bins_df = materialise(
        train_df.groupBy("product_band", "size_band", "holder_band").agg(
            F.count("*").alias("loans"), F.avg("label").alias("label")
        )
    )
    features = [
        F.col("holder_band"),
        F.col("product_band"),
        F.coalesce("size_band", F.lit(0.0)),
        F.col("size_band").isNull().cast("double"),
    ]
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="loans", regParam=_L2_REG_PARAM
    )
    model = regression.fit(
        bins_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    # Round to six decimals to remove floating-point noise from task ordering and keep scores reproducible.
    terms = [
        feature * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 6)))))
