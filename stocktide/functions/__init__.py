"""Reusable column expressions that define the business rules in one place."""
