"""Spark jobs for month-end valuation of leases pledged as collateral, and related processing."""

from pledgebook.sources.books import Books, read_books
from pledgebook.terms import ValuationTerms
from pledgebook.valuation.report import value_books

__all__ = ["Books", "ValuationTerms", "read_books", "value_books"]
