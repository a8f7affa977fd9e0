"""emporium: retail lake pipelines and analyses on Apache Spark.

The package turns raw copies of a shop database (channels, customers,
categories, products, inventory, orders and order lines), raw API request
bodies and event feeds into curated tables, a star schema, data-quality
findings and sales, customer and inventory analyses.

Layout:

- ``sources``   reading source tables, lake tables, CSV, JSON lookups and JDBC
- ``functions`` column expressions (names, phones, dates, money, JSON bodies)
- ``operators`` reusable DataFrame operators (dedupe, versions, trees,
                intervals, identities, quality rules, table writes, sketches)
- ``plans``     the jobs and analyses, one function per job
- ``streaming`` Structured Streaming jobs over the event feeds
"""

__version__ = "0.1.0"
