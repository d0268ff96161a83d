"""DataFrame-to-DataFrame operators: lines, commissions, audits, reports, maintenance."""
