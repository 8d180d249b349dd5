"""Networks of advisors connected by loan transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.columns import all_not_null, union_by_name
from lendmart.operators.components import connected_components
from lendmart.operators.joins import build_lookup_table
from lendmart.plans.advisors import compute_advisor_weights, join_assignments
from lendmart.plans.portfolio import filter_outstanding_balances
from lendmart.schemas import LOAN_KEY
from lendmart.session import materialise
from lendmart.sources.ledger import Ledger


def handover_networks(ledger: Ledger) -> DataFrame:
    """Return each advisor's connected component, identified by its minimum advisor ID, and its size.

    Transferring a delinquent loan lowers one advisor's arrears and raises another's, so a network is best
    evaluated as a whole. Advisors who share a loan or an assignment each get an edge to the minimum
    advisor ID in that group, rather than pairwise edges.
    """
    advisors = materialise(
        compute_advisor_weights(ledger, ["advisor_id"], staffed=True).drop("weight")
    )
    representatives = build_lookup_table(
        advisors, ["assignment_id"], F.min("advisor_id").alias("advisor_id")
    )
    loan_assignments = (
        filter_outstanding_balances(ledger.table("balances"))
        .select(*LOAN_KEY, "assignment_id")
        .distinct()
    )
    loan_advisors = materialise(
        join_assignments(loan_assignments, representatives, ledger)
    )

    min_id = F.min("advisor_id").alias("least")
    transferred_loans = build_lookup_table(
        loan_advisors, LOAN_KEY, min_id, F.count("*").alias("holders")
    ).where("holders > 1")
    used_assignments = build_lookup_table(
        loan_advisors,
        ["assignment_id"],
        min_id,
        F.max(all_not_null(LOAN_KEY)).alias("links"),
    )
    assignment_advisors = materialise(advisors.join(used_assignments, "assignment_id"))
    edges = union_by_name(
        [
            loan_advisors.join(transferred_loans, LOAN_KEY),
            assignment_advisors.where("links"),
        ]
    )
    components = connected_components(edges, "advisor_id", "least").withColumnRenamed(
        "node", "advisor_id"
    )

    members = (
        assignment_advisors.select("advisor_id")
        .distinct()
        .join(components, "advisor_id", "left")
        .select("advisor_id", F.coalesce("root", "advisor_id").alias("network_id"))
    )
    network_sizes = build_lookup_table(
        members, ["network_id"], F.count("*").alias("network_size")
    )
    return members.join(network_sizes, "network_id").select(
        "advisor_id", "network_id", "network_size"
    )
