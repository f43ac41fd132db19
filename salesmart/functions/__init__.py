"""Column-level helpers."""

from salesmart.functions.columns import (GRAINS, customer_balance_segment, decode_line_status,
                                         decode_return_flag, money, supplier_account_balance,
                                         surrogate_key, time_bucket)

__all__ = ["GRAINS", "customer_balance_segment", "decode_line_status", "decode_return_flag",
           "money", "supplier_account_balance", "surrogate_key", "time_bucket"]
