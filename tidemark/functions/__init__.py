"""Scalar Column functions shared by every operator."""

from tidemark.functions.scalar import (
    calendar_parts,
    clean_ticker,
    clip,
    div0,
    is_finite,
    next_weekday,
    parse_decimal,
    two_sided_normal_p,
    utc_date,
)

__all__ = [
    "calendar_parts",
    "clean_ticker",
    "clip",
    "div0",
    "is_finite",
    "next_weekday",
    "parse_decimal",
    "two_sided_normal_p",
    "utc_date",
]
