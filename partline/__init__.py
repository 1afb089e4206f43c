"""Parts-catalogue data jobs on PySpark.

The package turns the raw tables of an electronic-components marketplace
(offers, makers, SKUs, products, price rows, queued price/stock messages, a
row-change log, search logs, index commands, scraped listing records, feed
listings and database counters) into search documents, change actions, price
history, search results and monitoring figures.

Layout:

* ``functions`` - reusable ``Column`` builders (text cleaning, hashing,
  lenient numbers, search analysis, JSON helpers).
* ``sources``   - table readers, declared schemas and file sinks.
* ``operators`` - ``DataFrame -> DataFrame`` transformations.
* ``plans``     - whole jobs that take ``(spark, root)`` and read the tables
  under ``root``.
* ``streaming`` - Structured Streaming forms of the change, command, price,
  counter and feed jobs.
"""
