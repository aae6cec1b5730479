"""Plans: the pipeline's stored results, audits and reports as DataFrame functions.

Functions named after a result take DataFrames and return a DataFrame; the
``*_job`` helpers in :mod:`tidewater.plans.jobs` read the input tables from a
folder and wire the steps together.
"""
