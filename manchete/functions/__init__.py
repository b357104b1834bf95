"""Column expressions. All of them run in the JVM and are independent of the session time zone."""
