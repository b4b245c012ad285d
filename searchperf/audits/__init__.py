"""Read-only audits of the progress log, the fact table and source API calls."""
