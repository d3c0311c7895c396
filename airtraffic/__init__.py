"""Lakehouse jobs and analytics for aircraft position reports, written for PySpark."""
