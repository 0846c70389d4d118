"""Dashboard tables for patients, trends over time and workload."""
