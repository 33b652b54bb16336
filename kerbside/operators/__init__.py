"""Schema-independent DataFrame operators: keys, merges, lookups and checks.

Each operator takes column names as arguments and returns a DataFrame; none
collects data rows to the driver.
"""
