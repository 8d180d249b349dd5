"""Loan reporting on Spark: disbursement and portfolio marts, load jobs, quality checks and models."""

from lendmart.policy import BranchRule, Policy
from lendmart.session import build_session
from lendmart.sources.ledger import Ledger
from lendmart.sources.marts import Marts

__all__ = ["BranchRule", "Ledger", "Marts", "Policy", "build_session"]
