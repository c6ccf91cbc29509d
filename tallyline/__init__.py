"""tallyline: reconcile web-analytics purchase events with CRM booking records on Spark.

The library loads an analytics export (one row per tracked event, parameters as nested text)
and a CRM export (one row per opportunity), stages both, matches them by transaction id,
traces ad click ids across the two systems, explains the records that do not match and
reports match rates, trends and revenue variance.  Every step is a DataFrame-to-DataFrame
function, so Catalyst plans the whole job and the work scales with the cluster.

Layout:

* ``functions``  -- Column-level building blocks (parameter parsing, classifiers, rounding).
* ``sources``    -- declared schemas, table readers, CSV import/export, committed table store.
* ``operators``  -- DataFrame transformations: staging, reconciliation, reports, checks.
* ``plans``      -- multi-step jobs: the daily run, incremental and point-in-time rebuilds.
* ``streaming``  -- Structured Streaming versions of staging, upserts, counts and matching.
* ``jobs``       -- one ``(spark, data_dir)`` callable per named query.
"""

__version__ = "0.1.0"
