"""Normalisation of text labels, and comparison on ordinal scales."""

from collections.abc import Iterable, Sequence


def literals(labels: Iterable[str]) -> str:
    """Format trusted, library-defined labels as comma-separated SQL string literals."""
    return ", ".join(f"'{label}'" for label in labels)


def is_one_of(label: str, allowed: Iterable[str]) -> str:
    return f"({label} IN ({literals(allowed)}))"


def standardise(label: str) -> str:
    """Trim and lowercase a label."""
    return f"lower(trim({label}))"


def squeeze_spaces(text: str) -> str:
    """Trim the text and collapse consecutive spaces into one."""
    return f"regexp_replace(trim({text}), '  +', ' ')"


def label_to_rank(label: str, scale: Sequence[str]) -> str:
    """Map a label to its 1-based rank on an ordinal scale; null if it is not on the scale."""
    cases = (f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(scale, start=1))
    return f"CASE {label} {' '.join(cases)} END"


def rank_to_label(rank: str, scale: Sequence[str]) -> str:
    """Map a rank to its label; the inverse of :func:`label_to_rank`."""
    return f"element_at(array({literals(scale)}), {rank})"


def is_at_least(label: str, min_label: str, scale: Sequence[str]) -> str:
    """Check whether a label ranks at or above ``min_label``.

    String comparison would sort ``critical`` below ``high``. An ``IN`` predicate can also be
    pushed down to the file scan.
    """
    return is_one_of(label, scale[scale.index(min_label) :])
