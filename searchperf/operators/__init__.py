"""Reusable DataFrame transformations for the jobs, audits and streams."""
