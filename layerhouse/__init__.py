"""Layered (bronze / silver) warehouse jobs for CRM and ERP extracts, written as Spark jobs.

The package is organised the way the data flows:

* ``sources``   – reading the raw extract lines and the typed tables (batch and stream).
* ``functions`` – column expressions for the cleansing rules (codes, keys, dates, measures).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks: latest-row dedup, validity
  intervals, quality checks, profiles and previews.
* ``plans``     – the silver table transforms and the warehouse jobs (layer tables,
  bronze and silver loads, audit, quality reports, the full refresh).
* ``streaming`` – incremental, restart-safe versions of the loads.
"""
