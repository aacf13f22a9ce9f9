"""SQL expressions for binning numeric values and one-hot encoding categories."""

from collections.abc import Sequence
from dataclasses import dataclass

from formcast.functions.literals import literal
from formcast.functions.numbers import TOLERANCE, flag, safe_divide


@dataclass(frozen=True)
class BinSpec:
    """Labelled, right-closed bins defined by ``edges``.

    With ``include_lowest``, the first bin also includes its lower edge.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            self.edges
        ):
            raise ValueError(
                "bands need ascending edges, one more than they have labels"
            )


def cut(value: str, spec: BinSpec) -> str:
    """Return the label of the bin containing ``value``, or null if it is out of range."""
    lower_op = "<" if spec.include_lowest else "<="
    cases = " ".join(
        f"WHEN {value} <= {literal(edge)} THEN {literal(label)}"
        for edge, label in zip(spec.edges[1:], spec.labels, strict=True)
    )
    return (
        f"CASE WHEN {value} {lower_op} {literal(spec.edges[0])} THEN NULL {cases} END"
    )


def one_hot(value: str, labels: Sequence[str], prefix: str) -> dict[str, str]:
    """Return a 0/1 indicator column ``prefix_label`` per label. Null encodes as all zeros."""
    return {
        f"{prefix}_{label.lower()}": flag(f"{value} = {literal(label)}")
        for label in labels
    }


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the 1-based bin of ``value`` among ``n_bins`` equal bins from ``low`` to ``high``.

    Bins are left-closed, and the last also includes ``high``. A zero-width range has only bin 1.
    """
    position = safe_divide(
        f"({value} - {low} + {TOLERANCE}) * {n_bins}", f"{high} - {low}"
    )
    return f"int(least(coalesce(floor({position}), 0) + 1, {n_bins}))"


def bin_lower_edge(bin_number: str, low: str, high: str, n_bins: int) -> str:
    """Return the lower edge of the equal-width bin ``bin_number``."""
    return f"{low} + ({high} - {low}) * ({bin_number} - 1) / {n_bins}"
