"""Analytics on the monthly panel and the company-year table."""
