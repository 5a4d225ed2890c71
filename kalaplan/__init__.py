"""kalaplan: supply planning for a pharmaceutical distributor network on Spark.

The package turns raw stock, sales, target and delivery feeds into audited
point-in-time snapshots on the Jalali calendar, decides how much of each
product to ship to each distributor, and compares plans across methods and
what-if scenarios. Every step is a DataFrame job; nothing is collected to the
driver except scalars such as a batch id or a row count.

Layout
------
``sources``    table readers with declared schemas, the delivery archive and workbooks
``functions``  column expressions: Jalali calendar, lenient cell parsing, name keys
``operators``  DataFrame -> DataFrame building blocks (snapshots, audit, grid, rules, allocation)
``plans``      the planning store (staging, snapshots, ledger) and end-to-end feeds
``streaming``  Structured Streaming versions of the sales and delivery snapshots
``jobs``       ready-to-run jobs taking ``(spark, root)``, root being a folder of tables
"""

__version__ = "0.1.0"
