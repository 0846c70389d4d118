"""Load plans: batch jobs that populate the raw, staging and mart layers."""
