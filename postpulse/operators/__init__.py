"""Relational steps shared by batch and streaming jobs: DataFrame in, DataFrame out."""
