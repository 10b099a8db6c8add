"""Column expressions shared by the jobs.

Each helper states one semantic rule (exact decimal means, half-away-from-
zero rounding, NULL-propagating names, completed years) as a built-in Spark
expression, so every query keeps whole-stage code generation.
"""

from tablekit.functions.numeric import exact_mean, rounded, scaled, money
from tablekit.functions.text import full_name, plain_format
from tablekit.functions.dates import completed_years, month_start, days_between

__all__ = ["exact_mean", "rounded", "scaled", "money", "full_name", "plain_format",
           "completed_years", "month_start", "days_between"]
