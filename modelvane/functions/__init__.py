"""Column expressions. All of them run in the JVM; none calls back into Python."""
