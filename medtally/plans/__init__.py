"""The reports, snapshot jobs, copy jobs, run logs and data-quality checks."""
