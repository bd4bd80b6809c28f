"""DataFrame-to-DataFrame transformations that are independent of the warehouse's storage location.

Most are lazy and only build a query plan. Those that detect hot keys, train a model or materialize an intermediate
table trigger Spark jobs as soon as they are called.
"""
