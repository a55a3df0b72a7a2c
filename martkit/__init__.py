"""martkit: a PySpark library for a dimensional sales-and-rental warehouse.

It loads raw shop extracts into validated operational tables, maintains a
snowflake warehouse (calendar, slowly changing goat history, customer,
product and category dimensions, sales and rental facts, an order-to-goat
bridge) and answers revenue, rental and customer questions on top of it.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
