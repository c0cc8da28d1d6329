"""Column expressions: text folding, ZIP padding, time parsing and money."""

from emporium.functions.money import nan_to_null, to_money
from emporium.functions.text import fold_text, pad_zip, python_strip
from emporium.functions.times import elapsed_days, month_start, strict_timestamp, lenient_timestamp

__all__ = ["elapsed_days", "fold_text", "lenient_timestamp", "month_start", "nan_to_null",
           "pad_zip", "python_strip", "strict_timestamp", "to_money"]
