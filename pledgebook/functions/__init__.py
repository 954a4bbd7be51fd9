"""Column expressions: money, dates, business rules, text parsing and rates of return."""
