"""Structured Streaming jobs that keep tables up to date.

By default, each job processes all available data and then returns. Given a trigger interval ``every``, such as
``"5 minutes"``, it immediately returns the running ``StreamingQuery``. A job restarted on the same workspace
resumes where it stopped.
"""
