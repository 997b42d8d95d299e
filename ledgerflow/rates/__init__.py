"""Build, maintain, audit and query the daily exchange-rate table."""
