"""Column expressions for building, sizing and validating messages. All of them run in the JVM."""
