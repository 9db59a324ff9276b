"""Forecasters and supervised models, each fitted for all series in one Spark job."""
