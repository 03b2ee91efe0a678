"""Analytics on the stored tables: investment analysis, market research and renovation planning."""
