"""Jobs: named entry points ``job(spark, root) -> DataFrame`` over the landing tables in ``root``."""
