"""DataFrame plans that build the advisor, disbursement and portfolio reports from a ledger.

Source keys are not necessarily unique, and a duplicate row counts once per join match. The
``*_detail`` plans return every match. The ``*_totals`` plans produce the same sums without join
fan-out: they count the duplicates on each side of a join first and multiply the counts.
"""
