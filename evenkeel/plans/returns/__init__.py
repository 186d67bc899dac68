"""Product return jobs: dates, reasons, value and impact on order revenue."""
