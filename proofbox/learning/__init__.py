"""Spark ML models that complement the warehouse's rule-based logic."""
