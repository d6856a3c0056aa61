"""Connected components of linked texts: see ``sluice.operators.links``."""

from sluice.operators.links import components

__all__ = ["components"]
