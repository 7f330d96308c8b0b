"""Column-level helpers shared by the operators."""

from winback.functions.numeric import (fixed_text, js_round, py_round,
                                       safe_ratio, whole_amount, one_decimal)

__all__ = ["fixed_text", "js_round", "py_round", "safe_ratio",
           "whole_amount", "one_decimal"]
