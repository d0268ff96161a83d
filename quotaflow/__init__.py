"""quotaflow: sales-commission and invoice-reconciliation jobs on Spark.

Joins ERP documents, billing lines, order headers and CRM exports into one
invoice ledger; converts currencies and signs credit notes; computes
margin-adjusted, quota-gated commissions split between reps; audits the
sources against each other; keeps manual corrections across rebuilds; and
answers per-rep and per-quarter reporting queries.
"""

from quotaflow.policy import STANDARD_POLICY, Policy

__all__ = ["Policy", "STANDARD_POLICY"]
