"""Scalar column expressions shared by the operators."""

from bomlens.functions.text import (
    COMPONENT_CODE_PATTERN,
    MISSING_TEXTS,
    WHITESPACE,
    base_name,
    canonical_component,
    cell_at,
    is_missing,
    round5,
    strip_upper,
)

__all__ = [
    "COMPONENT_CODE_PATTERN",
    "MISSING_TEXTS",
    "WHITESPACE",
    "base_name",
    "canonical_component",
    "cell_at",
    "is_missing",
    "round5",
    "strip_upper",
]
