"""Column expressions: built-in Spark functions composed, evaluated in the JVM."""
