"""Reconcile mirrored trade reports and estimate transport-cost margins on Spark.

A trade flow is usually reported twice: by the exporter at FOB value and by the
importer at CIF value.  This package pairs the two reports, nets out re-exports
and re-imports, derives unit values and CIF/FOB ratios, attaches geographic
attributes, and estimates the CIF/FOB margin with distributed least squares,
influence diagnostics and repeated outlier trimming.

Every step is a function from DataFrames to DataFrames (``operators``), chained
into end-to-end plans (``plans``) over Parquet sources (``sources``), with a
Structured Streaming front end (``streaming``) that keeps the stored panel
current while reports arrive.
"""

__version__ = "0.4.2"
