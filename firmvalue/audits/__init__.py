"""Data quality audits: input errors, rows dropped by the build, and differences between releases."""
