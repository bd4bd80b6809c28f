"""Food-inspection analytics on Spark: from a dirty public feed to a star schema, risk marts and reports."""

__version__ = "0.1.0"
