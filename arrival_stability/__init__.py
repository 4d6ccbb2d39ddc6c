"""Spark jobs that measure the reliability of real-time departure estimates."""
