"""The jobs, one function per query, each taking ``(spark, root)`` where ``root`` holds the landed tables."""
