"""Bounds on what a caller may ask for."""

from __future__ import annotations


def at_most(value: int, most: int, what: str) -> int:
    """``value``, or an error if it is above ``most``: a shorter answer than asked for would look complete."""
    if value > most:
        raise ValueError(f"{what} is {value}; at most {most} are allowed")
    return value
