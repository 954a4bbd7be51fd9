"""The stages of the collateral valuation, each a pure function of DataFrames."""
