"""Column-level building blocks: dates, shares, text cleaning and quality rules."""
