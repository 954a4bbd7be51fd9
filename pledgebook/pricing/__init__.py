"""Present values, rates of return and repriced schedules."""
