"""Column expressions built on native Spark functions and evaluated entirely in the JVM."""
