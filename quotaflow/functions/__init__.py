"""Column functions shared by the operators."""

from quotaflow.functions.crm_codes import decode_stage, decode_units
from quotaflow.functions.numbers import (
    exact_sum,
    finite_or_null,
    money,
    nan_to_null,
    round_half_even,
    safe_divide,
    sanitize_numbers,
    sum0,
    zero_if_missing,
)
from quotaflow.functions.text import (
    clean_invoice_no,
    extract_order_ref,
    fold_accents,
    fold_name,
    is_blank,
    join_key,
    non_blank_text,
    strip_ws,
)

__all__ = [
    "clean_invoice_no", "decode_stage", "decode_units", "exact_sum", "extract_order_ref",
    "finite_or_null", "fold_accents", "fold_name", "is_blank", "join_key", "money",
    "nan_to_null", "non_blank_text", "round_half_even", "safe_divide", "sanitize_numbers",
    "strip_ws", "sum0", "zero_if_missing",
]
