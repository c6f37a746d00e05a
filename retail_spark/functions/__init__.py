"""Column expressions shared by the jobs. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from .exprs import (as_date, clamp_date, gender_allowed, int_div, promo_price, status_key,
                    status_label, utc_date, utf16_length)

__all__ = ["as_date", "clamp_date", "gender_allowed", "int_div", "promo_price", "status_key",
           "status_label", "utc_date", "utf16_length"]
