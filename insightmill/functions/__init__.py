"""Column-to-column functions. All of them are built-in Spark expressions that run in the JVM."""
