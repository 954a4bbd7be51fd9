"""Data quality and reconciliation checks that explain or validate valuation results."""
