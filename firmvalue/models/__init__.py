"""Statistical models fitted to the quotes, the panel and the company-year table."""
