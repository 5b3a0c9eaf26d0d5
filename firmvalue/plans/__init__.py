"""End-to-end jobs that read inputs, chain operators, run checks and write outputs."""
