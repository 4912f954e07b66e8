"""Spark jobs that curate a microscopy image catalogue into knowledge-base records."""
