"""tablekit: relational reporting and table maintenance as Spark jobs.

Reporting queries, bulk changes that return the rows they touch, schema
evolution, integrity checks with cascades, views and refreshable summaries,
and access audits over exported role and grant logs. Every job is a plan of
DataFrame transformations that Spark optimizes and distributes; nothing
passes whole through the driver.
"""

__version__ = "0.1.0"
