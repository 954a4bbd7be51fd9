"""Reports on the pool of leases pledged to each funder."""
