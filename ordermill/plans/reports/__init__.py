"""Jobs that report revenue and profitability."""
