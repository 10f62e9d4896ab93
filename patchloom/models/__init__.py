"""Spark ML models that infer information missing from published bulletins."""
