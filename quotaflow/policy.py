"""Business parameters of the commission engine, gathered in one object.

Every rule that the jobs apply (credit-note code, margin target, commission
rate, share split, gated brand and unit, tolerances) reads its constant from a
``Policy`` so that a deployment can change them without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    # Document type code of a credit note and ERP currency code of soles (PEN).
    credit_note_type: str = "07"
    erp_local_currency_code: str = "01"
    # Billing currency labels.
    billing_local_currency: str = "PEN"
    billing_usd_currency: str = "USD"
    # Margin below which the commissionable amount is scaled down.
    margin_target: float = 0.22
    # Share of the adjusted amount paid as commission.
    commission_rate: float = 0.01
    # Shares of the principal rep, the second rep, and the second rep on a
    # premium (project) deal.
    primary_share: float = 0.7
    secondary_share: float = 0.3
    premium_share: float = 0.5
    # Second rep name fragment and product fragment that trigger the premium share.
    premium_partner: str | None = None
    project_token: str = "Proy"
    # Product fragment that marks a service line, and the rep who owns services.
    service_token: str = "Serv-"
    service_owner: str | None = None
    # Brand whose sales are gated by quota, and the unit whose reps are gated.
    gated_product: str = "Vortexa"
    gated_unit: str = "UNAU"
    # Manual edits: allowed share range and the renormalisation tolerance.
    max_share: float = 2.0
    share_tolerance: float = 0.01
    # Analysis view: amount differences at or under this are not material.
    mismatch_tolerance: float = 0.01
    # CRM items begun before this date are not synchronised.
    crm_since: dt.date = dt.date(2025, 3, 1)
    # Reporting date: quarters begun by it are reported.
    as_of: dt.date = dt.date(2026, 6, 30)
    # Gate per calendar year (True) or per month and quarter number across
    # years (False).
    gate_by_year: bool = True

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)


# Parameters of the sales organisation whose data the jobs run on.
STANDARD_POLICY = Policy(premium_partner="Ilse", service_owner="Mauro Castrejón")
